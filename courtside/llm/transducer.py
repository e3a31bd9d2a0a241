"""Streaming BPE encoder and decoder that process their input in chunks with bounded state."""

import codecs
import re
import struct
import unicodedata
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import normalizers

from courtside.llm.vocabulary import ID_TYPE, Vocabulary, byte_alphabet

_PIECE, _PIECES_AT_ONCE = 2**13, 512
_WINDOW_LOOKAHEADS = 8
_NO_MERGE, _UNRANKED = 2**32 - 1, 2**32 - 2
_MEMO_BYTES, _ENTRY_BYTES = 2**26, 96
_MAX_BUFFERED_WORD_LENGTH = 48
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")

# Further input can only change how words overlapping the last two characters split, e.g. "'l" followed by "l".
_WORD_CONTEXT = 2


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _non_overlapping(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run (e.g. from a repeated letter), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


class WordTransducer:
    """Applies BPE merges over a sliding window a few times the lookahead in size, regardless of word length.

    The only per-word state is the window, which holds the bytes whose tokens are not yet final.
    """

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = {token: token_id for token_id, token in vocabulary.tokens.items()}
        self._inner_ids = np.array(
            [token_to_id[char] for char in byte_alphabet()], ID_TYPE
        )
        self._last_ids = np.array(
            [token_to_id[char + vocabulary.word_end] for char in byte_alphabet()],
            ID_TYPE,
        )
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._tokens = vocabulary.tokens
        self._lookahead = vocabulary.lookahead

    def _ranks(
        self, symbols: np.ndarray, window_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at ``indices`` paired with the next symbol in the same window."""
        next_idx = np.minimum(indices + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32 | symbols[next_idx]
        ).astype(np.uint32)
        return np.where(
            (window_ids[indices] == window_ids[next_idx]) & (indices < next_idx),
            ranks,
            _NO_MERGE,
        )

    def _merge(
        self, symbols: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each window's lowest-ranked merge until none remains, vectorized across ``window_ids``."""
        ranks = self._ranks(symbols, window_ids, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(window_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(window_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], window_ids[~is_active]))
            indices = _non_overlapping(np.flatnonzero(is_active & (ranks == min_ranks)))
            symbols[indices], is_active[indices + 1] = (
                self._merged[ranks[indices]],
                False,
            )
            ranks[indices] = ranks[indices - 1] = _UNRANKED
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            window_ids = window_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks == _UNRANKED)
            ranks[changed] = self._ranks(symbols, window_ids, changed)
        tokens, window_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(window_ids, kind="stable")
        return tokens[order], window_ids[order]

    def advance(self, data: bytes) -> tuple[bytes, bytes]:
        """Encode a partial word, returning the ids followed by a full lookahead and the remaining window."""
        ids, start, lookahead = [], 0, self._lookahead
        while len(data) - start > 2 * lookahead:
            window = np.frombuffer(
                data[start : start + _WINDOW_LOOKAHEADS * lookahead], np.uint8
            )
            tokens, _ = self._merge(
                self._inner_ids[window], np.zeros(len(window), np.int32)
            )
            ends = np.cumsum([len(self._tokens[token]) for token in tokens.tolist()])
            n_stable = np.searchsorted(ends, len(window) - lookahead, side="right")
            if not n_stable:
                break
            ids.append(tokens[:n_stable].tobytes())
            start += int(ends[n_stable - 1])
        return b"".join(ids), data[start:]

    def finish(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode complete ``words``, whose tokens are all final, and return the packed ids of each."""
        stable_ids, windows = zip(*map(self.advance, words))
        sizes = np.fromiter(map(len, windows), np.int64)
        data = np.frombuffer(b"".join(windows), np.uint8)
        symbols = self._inner_ids[data]
        last_idx = np.cumsum(sizes) - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        tokens, window_ids = self._merge(
            symbols, np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        )
        tail_ids = tokens.tobytes()
        ends = (np.cumsum(np.bincount(window_ids)) * ID_TYPE.itemsize).tolist()
        return [
            ids + tail_ids[start:end]
            for ids, start, end in zip(stable_ids, [0, *ends], ends)
        ]


class Encoder:
    """Incrementally encodes chunked text to the same ids the ``tokenizers`` library produces for the full text.

    Each stage buffers only what further input could change: a partial special token, a character that may be
    followed by a combining mark, the end of a word, and the merge lookahead.
    """

    def __init__(self, vocabulary: Vocabulary, *, match_specials: bool = True):
        self._vocabulary = vocabulary
        specials = sorted(
            vocabulary.specials if match_specials else (), key=len, reverse=True
        )
        self._special = (
            re.compile(f"({'|'.join(map(re.escape, specials))})") if specials else None
        )
        self._special_context = len(specials[0]) - 1 if specials else 0
        self._irregular_capital = re.compile(vocabulary.irregular_capitals)
        self._basic_word = re.compile(vocabulary.basic_word_pattern)
        self._word = re.compile(vocabulary.word_pattern)
        self._transducer = WordTransducer(vocabulary)
        self._memo, self._memo_bytes = {}, 0
        self._window = b""
        self._unmatched = self._uncomposed = self._unsplit = ""

    @property
    def held(self) -> int:
        """The number of characters and bytes buffered pending further input."""
        return sum(
            map(len, (self._unmatched, self._uncomposed, self._unsplit, self._window))
        )

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Encode complete texts, batching their chunks so that uncached words are encoded together."""
        chunks = (
            (
                text_idx,
                self._words(
                    text[start : start + _PIECE], final=start + _PIECE >= len(text)
                ),
            )
            for text_idx, text in enumerate(texts)
            for start in range(0, len(text), _PIECE)
        )
        ids = [[] for _ in texts]
        for batch in batched(chunks, _PIECES_AT_ONCE):
            text_indices, words = zip(*batch)
            for text_idx, chunk_ids in zip(text_indices, self._ids(words)):
                ids[text_idx].append(chunk_ids)
        return [b"".join(parts) for parts in ids]

    def encode(self, text: str) -> bytes:
        """Encode a complete text as packed token ids."""
        return self.encode_all([text])[0]

    def feed(self, text: str, final: bool = False) -> bytes:
        """Consume the next chunk and return the newly finalized ids. ``final`` flushes and starts a new text."""
        return self._ids([self._words(text, final)])[0]

    def _ids(self, chunks: Sequence[list[str | bytes]]) -> list[bytes]:
        """Return the packed ids of each chunk. Only words missing from the bounded cache go through the transducer."""
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache_misses = set().union(*chunks).difference(self._memo)
        words = [word for word in cache_misses if isinstance(word, str)]
        encoded = (
            self._transducer.finish([word.encode() for word in words]) if words else []
        )
        pre_encoded = [ids for ids in cache_misses if isinstance(ids, bytes)]
        self._memo.update(zip(words + pre_encoded, encoded + pre_encoded))
        self._memo_bytes += sum(map(len, encoded + pre_encoded)) + _ENTRY_BYTES * len(
            cache_misses
        )
        return [b"".join(map(self._memo.__getitem__, chunk)) for chunk in chunks]

    def _words(self, text: str, final: bool) -> list[str | bytes]:
        """Return the words a chunk completes. Special tokens and parts of words spanning chunks are packed ids."""
        text = self._unmatched + text
        *parts, rest = self._special.split(text) if self._special else [text]
        words = []
        for plain, special in batched(parts, 2):
            words += self._split(self._normalize(plain, True), True)
            words.append(pack_ids([self._vocabulary.specials[special]]))
        split_idx = len(rest) if final else max(0, len(rest) - self._special_context)
        self._unmatched = rest[split_idx:]
        return words + self._split(self._normalize(rest[:split_idx], final), final)

    def _normalize(self, text: str, final: bool) -> str:
        if self._vocabulary.composes:
            text = self._uncomposed + text
            if not unicodedata.is_normalized("NFC", text):
                text = normalizers.NFC().normalize_str(text)
            split_idx = len(text) if final else max(0, len(text) - 1)
            while 0 < split_idx < len(text) and unicodedata.combining(text[split_idx]):
                split_idx -= 1
            text, self._uncomposed = text[:split_idx], text[split_idx:]
        if not self._vocabulary.lowercases:
            return text
        if not text.isascii() and self._irregular_capital.search(text):
            return normalizers.Lowercase().normalize_str(text)
        return text.lower()

    def _split(self, text: str, final: bool) -> list[str | bytes]:
        text = self._unsplit + text
        is_bmp = text.isascii() or not _NON_BMP_CHAR.search(text)
        words = (self._basic_word if is_bmp else self._word).findall(text)
        tail, n_pending = "", 0
        while (
            not final
            and words
            and len(tail) < _WORD_CONTEXT
            and text.endswith(words[-1] + tail)
        ):
            tail = words.pop() + tail
            n_pending = n_pending + 1

        if words and self._window:
            words[:1], self._window = (
                self._transducer.finish([self._window + words[0].encode()]),
                b"",
            )
        if n_pending == 1 and len(tail) > _MAX_BUFFERED_WORD_LENGTH:
            ids, self._window = self._transducer.advance(
                self._window + tail[:-_WORD_CONTEXT].encode()
            )
            words, tail = [*words, ids], tail[-_WORD_CONTEXT:]
        self._unsplit = tail
        return words


class Decoder:
    """Incrementally decodes chunks of ids to text, buffering at most three bytes of an incomplete character.

    As in the ``tokenizers`` library, a vocabulary with no decoder produces space-separated token strings.
    ``readable`` decodes their bytes instead and adds a space at the end of each word. Unknown ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, *, readable: bool = False):
        tokens = vocabulary.tokens
        if readable and vocabulary.word_end:
            tokens = {
                token_id: token.replace(vocabulary.word_end, " ")
                for token_id, token in tokens.items()
            }
        if readable or vocabulary.decodes_bytes:
            to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
            self._separator = b""
            token_bytes = {
                token_id: token.translate(to_byte).encode("latin-1")
                for token_id, token in tokens.items()
            }
        else:
            self._separator = b" "
            token_bytes = {
                token_id: self._separator + token.encode()
                for token_id, token in tokens.items()
            }
        token_bytes |= {
            token_id: self._separator + token.encode()
            for token, token_id in vocabulary.specials.items()
        }
        self._unknown_id = max(token_bytes) + 1
        self._bytes = pa.array(
            [token_bytes.get(i, b"") for i in range(self._unknown_id + 1)], pa.binary()
        )
        self._unfinished, self._at_start = b"", True

    def decode(self, ids: bytes) -> str:
        """Decode a complete sequence of packed token ids."""
        starts = range(0, len(ids), _PIECE)
        return "".join(
            self.feed(ids[start : start + _PIECE], start == starts[-1])
            for start in starts
        )

    def spell(self, ids: bytes) -> tuple[bytes, np.ndarray]:
        """Return the concatenated token bytes for ``ids``, and each token's start offset plus the final end offset."""
        tokens = self._bytes.take(
            np.minimum(np.frombuffer(ids, ID_TYPE), self._unknown_id)
        )
        # An Arrow binary array already stores both: an offsets buffer and a contiguous values buffer.
        _, offsets, values = tokens.buffers()
        return values[: tokens.total_values_length].to_pybytes(), np.frombuffer(
            offsets, np.int32, len(tokens) + 1
        )

    def feed(self, ids: bytes, final: bool = False) -> str:
        """Consume the next ids and return the newly completed characters. ``final`` flushes and starts a new text."""
        data, _ = self.spell(ids)
        if data and self._at_start:
            data, self._at_start = data[len(self._separator) :], False
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished, self._at_start = data[consumed:], self._at_start or final
        return text
