"""Match a weighted lexicon against text that may be obfuscated with homoglyphs or leetspeak."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic, Greek and phonetic homoglyphs of Latin letters.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕΕε",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Soft hyphen, zero-width characters and the byte order mark, which can appear invisibly inside a word.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak digits and symbols. Characters that can mean either i or l map to 1, which matches both.
_LEET_SUBSTITUTIONS = str.maketrans("0345789@$!|", "oeastbgas11")

_TO_LATIN = {
    glyph: latin for latin, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(_INVISIBLE_CHARS, "")
_OBFUSCATED_CHAR = re.compile(f"[{''.join(_TO_LATIN)}]")
_LEET_CHARS = re.compile(r"[0-9@$!|]+")
# Combining marks from Hebrew through Myanmar. They are part of words, but Python doesn't treat them as letters.
_MARKS = "".join(
    char
    for char in map(chr, range(0x590, 0x10A0))
    if unicodedata.category(char).startswith("M")
)
_SEPARATOR = re.compile(rf"[^\w {_MARKS}]")
_ASCII_SEPARATORS = {code: " " for code in range(128) if not chr(code).isalnum()}


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of phrases within which term matches are ignored.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix, which matches the start of any longer word.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Seed lexicon of common English insults and their benign uses. It requires no labeled data.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            "asshole bastard bitch idiot idiots imbecile moron morons scum scumbag".split(),
            1.0,
        ),
        **dict.fromkeys(
            "disgusting dumb jerk loser losers pathetic stupid worthless".split(), 0.8
        ),
        **dict.fromkeys("clown clowns garbage trash".split(), 0.6),
        **dict.fromkeys(["go to hell", "kill yourself", "shut up"], 1.0),
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "dumb luck",
        "garbage collection",
        "garbage time",
        "idiot proof",
        "knee jerk",
        "losers bracket",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
        "trash talk",
    ),
)


def _decode_leetspeak(match: re.Match) -> str:
    """Decode a run of digits and symbols adjacent to a letter, preserving leading and trailing punctuation."""
    text, run = match.string, match[0]
    alpha_before = text[match.start() - 1 : match.start()].isalpha()
    alpha_after = text[match.end() : match.end() + 1].isalpha()
    if not (alpha_before or alpha_after):
        return run
    start = 0 if alpha_before else len(run) - len(run.lstrip("!|@"))
    end = len(run) if alpha_after else len(run.rstrip("!|@" + "$" * ("$$$" in run)))
    return run[:start] + run[start:end].translate(_LEET_SUBSTITUTIONS) + run[end:]


def fold(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase words, normalizing homoglyphs and leetspeak.

    Accents are preserved because they distinguish words in many languages.
    """
    if not text.isascii():
        text = unicodedata.normalize(
            "NFKC", _OBFUSCATED_CHAR.sub(lambda match: _TO_LATIN[match[0]], text)
        )
    text = _LEET_CHARS.sub(_decode_leetspeak, text.lower())
    if text.isascii():
        return text.translate(_ASCII_SEPARATORS).split()
    return _SEPARATOR.sub(" ", text).replace("_", " ").split()


def _skeleton(normalized: str) -> str:
    return normalized.replace("l", "i").replace("1", "i")


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text, with an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := fold(term):
                pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
                key = _skeleton(pattern)
                self._automaton.add_word(
                    key, [*self._automaton.get(key, ()), (pattern, weight)]
                )
        self._automaton.make_automaton()

    def weigh(self, words: Sequence[str]) -> float:
        """Sum the weights of terms matched in normalized ``words``, counting only the highest per start offset."""
        text = f" {' '.join(words)} "
        matches, exception_ends = [], {}
        for end, entries in (
            self._automaton.iter(_skeleton(text)) if len(self._automaton) else ()
        ):
            for pattern, weight in entries:
                start = end + 1 - len(pattern)
                if any(
                    actual not in (expected, "1")
                    for actual, expected in zip(text[start : end + 1], pattern)
                ):
                    continue
                if weight is None:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
                elif pattern.endswith(" ") or text[end + 1] != " ":
                    matches.append((weight, start, end))
        max_weights = {
            start: weight
            for weight, start, end in sorted(matches)
            if end > exception_ends.get(start, 0)
        }
        return sum(max_weights.values())
