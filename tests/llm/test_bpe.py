import hashlib
import itertools
import random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import bpe, queries
from courtside.llm.transducer import Decoder, Encoder, pack_ids
from courtside.llm.vocabulary import load_vocabulary, compute_min_lookahead
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'lsrev !1\n\t\x1c\xa0Σİ\u03a9\u0301\u0323\u1100\u1161\u11a8中😀𐐀",
    "<|endoftext|>",
    "<|",
    "the",
    "ab" * 30,
]


@pytest.fixture(
    scope="module", params=[queries.DOCUMENT_VOCABULARY, queries.CHAT_VOCABULARY]
)
def codec(request, library_tokenizer):
    vocabulary = load_vocabulary(request.param)
    reference = library_tokenizer(request.param)
    return SimpleNamespace(
        vocabulary=vocabulary,
        encoder=Encoder(vocabulary),
        decoder=Decoder(vocabulary),
        library=reference,
        expected=lambda text: pack_ids(
            reference.encode(text, add_special_tokens=False).ids
        ),
    )


@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    step=st.integers(1, 70),
)
def test_streaming_encode_matches_reference_for_any_chunk_size(codec, text, step):
    streamed = b"".join(
        codec.encoder.feed(text[start : start + step])
        for start in range(0, len(text), step)
    )
    assert (
        streamed + codec.encoder.feed("", final=True)
        == codec.encoder.encode(text)
        == codec.expected(text)
    )


def test_encode_matches_reference_for_first_two_unicode_planes(codec):
    text = "a".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert codec.encoder.encode(text) == codec.expected(text)


@pytest.mark.parametrize(
    "word",
    [
        random_text(1, 3000).replace(" ", ""),
        "a" * 20_001,
        "=" * 9000,
        "中文" * 3000,
        " " * 9000,
    ],
)
def test_encoder_buffer_stays_bounded_for_long_words(codec, word):
    ids = []
    for start in range(0, len(word), 500):
        ids.append(codec.encoder.feed(word[start : start + 500]))
        assert codec.encoder.held <= 2 * codec.vocabulary.lookahead + 100
    assert b"".join(ids) + codec.encoder.feed("x", final=True) == codec.expected(
        word + "x"
    )


def reference_token_spans(word: tuple, merges: list) -> list[tuple]:
    """Apply BPE merges to ``word`` in order and return (token, end offset) pairs."""
    tokens = [(symbol, end) for end, symbol in enumerate(word, 1)]
    for left, right, merged in merges:
        i = 0
        while i + 1 < len(tokens):
            if (tokens[i][0], tokens[i + 1][0]) == (left, right):
                tokens[i : i + 2] = [(merged, tokens[i + 1][1])]
            i += 1
    return tokens


def test_lookahead_accounts_for_chained_merges():
    assert (
        compute_min_lookahead([(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)], range(5))
        == 5
    )
    assert (
        compute_min_lookahead([(0, 1, 5), (1, 2, 6), (2, 3, 7), (3, 4, 8)], range(5))
        == 2
    )
    with pytest.raises(ValueError, match="earlier"):
        compute_min_lookahead([(2, 0, 3), (0, 1, 2)], range(2))


@pytest.mark.parametrize("seed", range(8))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(token), rng.randrange(token), token) for token in range(2, 6)
    ]
    stable_end = 9 - (compute_min_lookahead(merges, range(2)) - 1)
    for word in itertools.product(range(2), repeat=12):
        stable_tokens = [
            token
            for token in reference_token_spans(word[:9], merges)
            if token[1] <= stable_end
        ]
        assert (
            reference_token_spans(word, merges)[: len(stable_tokens)] == stable_tokens
        )


@settings(max_examples=300, deadline=None)
@given(
    ids=st.lists(
        st.integers(90, 260)
        | st.integers(0, 50_300)
        | st.sampled_from([49_407, 50_256])
    )
)
def test_streaming_decode_matches_reference(codec, ids):
    streamed = "".join(
        codec.decoder.feed(pack_ids([token])) for token in ids
    ) + codec.decoder.feed(b"", final=True)
    assert (
        streamed
        == codec.decoder.decode(pack_ids(ids))
        == codec.library.decode(ids, skip_special_tokens=False)
    )


def test_readable_decoding_restores_words():
    vocabulary = load_vocabulary(queries.DOCUMENT_VOCABULARY)
    assert (
        Decoder(vocabulary, readable=True).decode(
            Encoder(vocabulary).encode("Ünï  cödé")
        )
        == "ünï cödé "
    )


def test_round_trip_handles_edge_case_rows(spark):
    vocabulary = load_vocabulary(queries.CHAT_VOCABULARY)
    rows = [
        (1, None),
        (None, ""),
        (2, "naïve 😀\r\n"),
        (2, "naïve 😀\r\n"),
        (3, random_text(1, 40_000)),
    ]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows), "ids"), vocabulary),
        vocabulary,
    )
    assert result.columns == ["doc_id", *CONFLICTING_COLUMNS, "text"]
    assert [(row.doc_id, row.text) for row in result.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    assert (
        bpe.decode(table(spark, "ids binary", [(None,)]), vocabulary).first().text == ""
    )


def test_round_trip_matches_reference_on_sample_documents(
    spark, data_dirs, library_tokenizer
):
    reference = library_tokenizer(queries.DOCUMENT_VOCABULARY)
    actual = {
        row[0]: row[1:]
        for row in queries.token_round_trip(spark, data_dirs["small"]).collect()
    }
    for doc in sample_rows(data_dirs["small"], "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), reference.decode(ids, False).encode())
        )
        assert actual[doc["doc_id"]] == (len(ids), *digests)
