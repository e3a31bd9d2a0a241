"""Load a BPE vocabulary from a ``tokenizers`` JSON file and compute the lookahead its merges require."""

import functools
import json
import os
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

ID_TYPE = np.dtype("<u4")
"""Token ids are packed as little-endian unsigned 32-bit integers, matching the training shard format."""

# The two supported pre-tokenization patterns: the first keeps whitespace, the second drops it.
_SPLIT_PATTERN_KEEP_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
_SPLIT_PATTERN_DROP_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Unicode has letters, digits and spaces only in its first four planes.
_BASIC_PLANE, _LETTER_PLANES = 0x10000, 0x40000


@dataclass(frozen=True)
class Vocabulary:
    """The tokens, merges and settings required for encoding and decoding, as plain data."""

    tokens: dict[int, str]
    """Token strings by id: one :func:`byte_alphabet` character per byte, plus ``word_end`` for word-final tokens."""
    merges: np.ndarray
    """The left, right and merged ids of each merge, in rank order."""
    specials: dict[str, int]
    word_end: str
    lookahead: int
    """The number of bytes of the same word that must follow a token before it is final."""
    composes: bool
    lowercases: bool
    irregular_capitals: str
    """A regex matching characters that ``str.lower`` may treat differently from the ``tokenizers`` library."""
    basic_word_pattern: str
    """A variant of ``word_pattern`` limited to the Basic Multilingual Plane that runs several times faster."""
    word_pattern: str
    decodes_bytes: bool


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def compute_min_lookahead(
    merges: Sequence[Sequence[int]], byte_ids: Iterable[int]
) -> int:
    """Return how many bytes must follow a token before the rest of its word can no longer change it.

    New bytes can merge with the last buffered token, preventing it from merging with its predecessor. That frees
    the predecessor for another merge, and the effect cascades leftwards. Each step in the chain is a later merge
    whose right part starts with the previous step's left part, and it extends the affected range by the length
    of its own left part. Iterating over the merges in reverse finds the longest chain. One extra byte is added
    because the last buffered byte may turn out to end the word.
    """
    sizes, left_parts = dict.fromkeys(byte_ids, 1), {}
    for left, right, merged in merges:
        if left not in sizes or right not in sizes or merged in sizes:
            raise ValueError(
                "Lookahead is bounded only if each merge makes a new token from earlier ones."
            )
        sizes[merged], left_parts[merged] = sizes[left] + sizes[right], left

    max_chain_bytes = dict.fromkeys(sizes, 0)
    for left, prefix, _ in reversed(merges):
        chain_bytes = sizes[left] + max_chain_bytes[left]
        while prefix is not None:
            max_chain_bytes[prefix] = max(max_chain_bytes[prefix], chain_bytes)
            prefix = left_parts.get(prefix)
    return max(max_chain_bytes.values()) + 1


def _unicode_characters(limit: int) -> str:
    return "".join(map(chr, [*range(0xD800), *range(0xE000, limit)]))


@functools.cache
def _expand_character_class(character_class: str, limit: int) -> str:
    """Expand a character class to code point ranges using the ``tokenizers`` Unicode tables rather than Python's."""
    chars = normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        _unicode_characters(limit)
    )
    code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def _to_python_regex(pattern: str, limit: int) -> str:
    return re.sub(
        r"\\s|\\p\{[LN]\}",
        lambda match: _expand_character_class(match[0], limit),
        pattern,
    )


@functools.cache
def _special_casing_pattern() -> str:
    characters = _unicode_characters(_BASIC_PLANE).replace(" ", "")
    lowercased = normalizers.Lowercase().normalize_str(" ".join(characters)).split(" ")
    differing = "".join(
        char
        for char, lower in zip(characters, lowercased, strict=True)
        if char.lower() != lower
    )
    # Only Python lowercases sigma to its final form at the end of a word. A single range for the supplementary
    # planes is faster to match than a list of their exceptions.
    return f"[Σ{differing}\U00010000-\U0010ffff]"


def _get_pre_tokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _SPLIT_PATTERN_KEEP_SPACE
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            pattern == _SPLIT_PATTERN_DROP_SPACE
        ):
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")


def _get_normalizer_types(normalizer: dict | None, pattern: str) -> list[str]:
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    step_types = [
        step["type"]
        for step in steps
        if (step, pattern) != (_COLLAPSE_SPACE, _SPLIT_PATTERN_DROP_SPACE)
    ]
    if step_types not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
        raise ValueError(f"Unsupported normalizer: {normalizer}")
    return step_types


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain byte-pair models are supported.")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {decoder}")
    for token in config["added_tokens"]:
        if any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"Unsupported added token: {token}")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``.

    Truncation and padding settings are ignored. Other settings that would change the ids raise ``ValueError``.
    """
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    config = json.loads(file.read_text(encoding="utf-8"))
    _validate_tokenizer_config(config)
    pattern = _get_pre_tokenizer_pattern(config["pre_tokenizer"])
    normalizer_types = _get_normalizer_types(config["normalizer"], pattern)

    model = config["model"]
    token_to_id = model["vocab"]
    word_end = model["end_of_word_suffix"] or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    byte_ids = [
        token_to_id[char + suffix]
        for char in byte_alphabet()
        for suffix in ("", word_end)
    ]
    return Vocabulary(
        tokens={token_id: token for token, token_id in token_to_id.items()},
        merges=np.array(merges, ID_TYPE).reshape(-1, 3),
        specials={token["content"]: token["id"] for token in config["added_tokens"]},
        word_end=word_end,
        lookahead=compute_min_lookahead(merges, byte_ids),
        composes="NFC" in normalizer_types,
        lowercases="Lowercase" in normalizer_types,
        irregular_capitals=_special_casing_pattern(),
        basic_word_pattern=_to_python_regex(pattern, _BASIC_PLANE),
        word_pattern=_to_python_regex(pattern, _LETTER_PLANES),
        decodes_bytes=config["decoder"] is not None,
    )
