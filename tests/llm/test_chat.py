"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import chat, queries
from courtside.llm.tables import SCHEMAS
from courtside.llm.vocabulary import ID_TYPE, load_vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import random_text, table, with_conflicting_columns

PIECES = [
    chat.TURN_START,
    chat.TURN_END,
    "<|endoftext|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "n",
    " ",
    "é",
    "assistant",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.CHAT_VOCABULARY)


@pytest.fixture(scope="module")
def template(vocabulary):
    return chat.ChatTemplate(vocabulary)


def test_segments_are_joined_with_special_token_ids(template, library_tokenizer):
    reference = library_tokenizer(queries.CHAT_VOCABULARY)
    user, assistant, hi, yes, newline = (
        reference.encode(text).ids
        for text in ("user", "assistant", "\nhi", "yes", "\n")
    )
    ids, loss_mask = template.assemble(
        template.encode_turns([("user", "\nhi"), ("assistant", "yes")]), ["assistant"]
    )
    prompt = [50257, *user, *newline, *hi, 50258, *newline, 50257, *assistant, *newline]
    assert np.frombuffer(ids, ID_TYPE).tolist() == [*prompt, *yes, 50258, *newline]
    assert list(loss_mask) == [0] * len(prompt) + [1] * len(yes) + [0, 0]


@settings(max_examples=300, deadline=None)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | TEXTS, TEXTS), min_size=1, max_size=4
    )
)
def test_content_cannot_inject_turn_markers(template, turns):
    formatted, decoded_turns, loss_text = template.read(
        *template.assemble(template.encode_turns(turns), ["assistant"])
    )
    assert decoded_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert (
        formatted.count(chat.TURN_START) == formatted.count(chat.TURN_END) == len(turns)
    )
    assert "<|endoftext|>" not in formatted


def digests(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    marker_chars = len(turns) * len(chat.TURN_START + chat.TURN_END)
    return (
        conv_id,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        len(transcript) + marker_chars,
    )


def test_conversation_digests_handle_edge_case_rows(spark, as_if_large):
    long_text = random_text(1, 30_000)
    many_turns = [("assistant", f"reply {turn}") for turn in range(1000)]
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, -5, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2 + [
        (2, turn, *many_turns[turn]) for turn in reversed(range(1000))
    ]
    rows += [(3, turn % 2, *many_turns[turn]) for turn in range(1000)] + [
        (4, 0, "user", "")
    ]
    expected = [
        digests(
            1, [("", ""), ("assistant", "a"), ("assistant", "b"), ("user", "last")]
        ),
        digests(None, [("assistant", long_text)] * 2),
        digests(2, many_turns),
        digests(3, sorted(many_turns[::2]) + sorted(many_turns[1::2])),
        digests(4, [("user", "")]),
    ]
    turns_df = with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], rows), "section", "ids"
    )
    assert_rows(queries.conversation_digests(turns_df), expected)
    assert queries.conversation_digests(turns_df.limit(0)).collect() == []


def test_long_conversation_is_split_into_bounded_chunks(spark, vocabulary):
    turns_df = table(
        spark,
        SCHEMAS["conversations"],
        [(1, min(turn, 25), "user", "x") for turn in range(50)],
    )
    formatted_df = chat.format_conversations(turns_df, vocabulary, section_turns=10)
    assert_rows(
        formatted_df.select("section", "part"), [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2)]
    )


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="unchanged"):
        chat.format_conversations(
            spark.range(0), load_vocabulary(queries.DOCUMENT_VOCABULARY)
        )
