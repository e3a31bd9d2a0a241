"""Chat formatting for training. Conversations are assembled from token ids to prevent turn marker injection."""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import replace
from itertools import batched, groupby, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import derive_column, map_rows, clean_text
from courtside.llm.transducer import Decoder, Encoder, pack_ids
from courtside.llm.vocabulary import ID_TYPE, Vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SECTION_TURNS = 256

_TURNS_PER_BATCH = 256
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_TYPE = pa.struct(
    {"formatted": pa.string(), "turns": pa.list_(_TURN_TYPE), "loss_text": pa.string()}
)


class EncodedTurn(NamedTuple):
    """A turn's role, with the packed token ids of its role and text."""

    role: str
    role_ids: bytes
    text_ids: bytes


class ChatTemplate:
    """Formats a turn as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

    Markers missing from the vocabulary get reserved ids after its highest id. Special token strings in a role or
    text are escaped with a backslash after their first character; already escaped ones get another, so escaping
    is reversible. Backslashes and newlines in a role are also escaped, so the first newline terminates the role.
    """

    def __init__(self, vocabulary: Vocabulary):
        special_tokens = dict(vocabulary.specials)
        for marker in (TURN_START, TURN_END):
            special_tokens.setdefault(
                marker, max(*vocabulary.tokens, *special_tokens.values()) + 1
            )
        self._start_id = special_tokens[TURN_START]
        self._end_id = special_tokens[TURN_END]
        self._encode = Encoder(vocabulary, match_specials=False).encode_all
        self._spell = Decoder(replace(vocabulary, specials=special_tokens)).spell
        self._line_break = self._encode(["\n"])[0]
        token_patterns = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._control = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in token_patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in token_patterns)
        )

    def escape(self, text: str) -> str:
        """Escape all special token strings in ``text``."""
        return self._control.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def encode_turns(self, turns: Iterable[tuple[str, str]]) -> Iterator[EncodedTurn]:
        """Escape and encode each turn's role and text separately."""
        for batch in batched(turns, _TURNS_PER_BATCH):
            roles, texts = zip(*batch)
            escaped_roles = {
                role: self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
                for role in set(roles)
            }
            role_ids = dict(
                zip(escaped_roles, self._encode(list(escaped_roles.values())))
            )
            yield from map(
                EncodedTurn,
                roles,
                map(role_ids.get, roles),
                self._encode(list(map(self.escape, texts))),
            )

    def assemble(
        self, turns: Iterable[EncodedTurn], trained_roles: Collection[str]
    ) -> tuple[bytes, bytes]:
        """Return the concatenated ids and a loss mask with one byte per id, set to 1 for ``trained_roles`` text."""
        prefix = pack_ids([self._start_id])
        suffix = pack_ids([self._end_id]) + self._line_break
        segments, is_trained = [], []
        for turn in turns:
            segments += [
                prefix + turn.role_ids + self._line_break,
                turn.text_ids,
                suffix,
            ]
            is_trained += [False, turn.role in trained_roles, False]

        sizes = np.array([len(segment) // ID_TYPE.itemsize for segment in segments])
        ends = np.cumsum(sizes)
        mask_deltas = np.zeros(sizes.sum(), np.int8)
        mask_deltas[(ends - sizes)[is_trained]] += 1
        mask_deltas[ends[is_trained]] -= 1
        return b"".join(segments), np.cumsum(mask_deltas, dtype=np.int8).tobytes()

    def read(
        self, ids: bytes, loss_mask: bytes
    ) -> tuple[str, list[tuple[str, str]], str]:
        """Decode assembled ``ids`` into formatted text, turns, and the unescaped text selected by ``loss_mask``."""
        tokens, turns = np.frombuffer(ids, ID_TYPE), []
        data, offsets = self._spell(ids)

        def decode_span(start: int, end: int) -> str:
            return self.unescape(
                data[offsets[start] : offsets[end]].decode(errors="replace")
            )

        for start, end in zip(
            np.flatnonzero(tokens == self._start_id),
            np.flatnonzero(tokens == self._end_id),
        ):
            escaped_role, _, text = decode_span(start + 1, end).partition("\n")
            turns.append(
                (
                    re.sub(
                        r"\\([\\n])",
                        lambda match: match[1].replace("n", "\n"),
                        escaped_role,
                    ),
                    text,
                )
            )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(loss_mask, np.int8), prepend=0, append=0)
        )
        return (
            data.decode(errors="replace"),
            turns,
            "".join(decode_span(*span) for span in batched(boundaries, 2)),
        )


def section_of_turn(section_turns: int = SECTION_TURNS) -> Column:
    """Return the index of the conversation section that contains each row's ``turn``."""
    return F.floor(F.col("turn") / section_turns)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Apply :class:`ChatTemplate` to ``(conv_id, turn, role, text)`` rows to produce ``ids`` and ``loss_mask``.

    Most conversations yield one row. Long ones are distributed across tasks in ``section``s of ``section_turns``
    turn numbers, and a section with more rows than that is split into ``part``s. Concatenating rows by section and
    part, nulls last, reconstructs the conversation without truncation. The parts of a section are consecutive
    within a single partition.

    Turns are sorted by number, nulls last, then by role and text. Duplicates are kept. A null role or text is
    treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """
    if (
        vocabulary.composes
        or vocabulary.lowercases
        or vocabulary.word_end
        or not vocabulary.decodes_bytes
    ):
        raise ValueError(
            "Conversations need a vocabulary that gives back every text unchanged."
        )

    def assemble_sections(rows: Iterator[tuple]) -> Iterator[tuple]:
        template, (key_rows, turn_rows) = ChatTemplate(vocabulary), tee(rows)
        encoded = zip(key_rows, template.encode_turns(row[2:] for row in turn_rows))
        for key, section in groupby(encoded, lambda pair: pair[0][:2]):
            for part_index, part in enumerate(batched(section, section_turns)):
                yield *key, part_index, *template.assemble(
                    [turn for _, turn in part], trained_roles
                )

    sections = turns.select(
        F.col("conv_id").cast("long"),
        section_of_turn(section_turns).alias("section"),
        "turn",
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
    )
    sorted_turns = sections.repartition("conv_id", "section").sortWithinPartitions(
        *sections.columns
    )
    return map_rows(sorted_turns.drop("turn"), assemble_sections, _FORMATTED_SCHEMA)


def decode_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row from :func:`format_conversations` into ``formatted`` text, ``turns`` and ``loss_text``."""

    def make_decoder():
        template = ChatTemplate(vocabulary)
        return lambda row: template.read(**row)

    df = formatted.select(*_FORMATTED_SCHEMA.names)
    token_cols = ["ids", "loss_mask"]
    decoded = derive_column(
        df,
        F.struct(*token_cols),
        pa.field("reading", _DECODED_TYPE),
        make_decoder,
        drop=token_cols,
    )
    return decoded.select("conv_id", "section", "part", "reading.*")
