"""Queries that run each corpus operator on its full table with production settings.

Queries with large outputs return digests instead, which can be used to compare runs.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    bpe,
    chat,
    packing,
    permutation_index,
    pivot_index,
    simhash,
    toxicity,
    warc,
)
from courtside.llm.extraction import extract_main_text
from courtside.llm.line_dedup import remove_shared_blocks
from courtside.llm.tables import map_rows, read_table
from courtside.llm.vectors import filter_valid_vectors
from courtside.llm.vocabulary import load_vocabulary
from courtside.operators.joins import broadcast_if_small, join_null_safe
from courtside.session import new_work_dir

DOCUMENT_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS, DOCUMENT_END_ID = 2048, 0
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return permutation_index.search(
        permutation_index.build_index(vectors),
        vectors.filter(F.col("id") % 20 == 0),
        20,
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and find the exact top 5 by inner product for each id divisible by 50."""
    vectors = pivot_index.quantize(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings")), 256
    )
    return pivot_index.search(
        pivot_index.build_index(vectors), vectors.filter(F.col("id") % 50 == 0), 5
    )


def place_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences, returning each chunk's position and a checksum of its token ids."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), load_vocabulary(DOCUMENT_VOCABULARY)
    )
    chunks = packing.split_into_chunks(encoded, SEQUENCE_TOKENS, DOCUMENT_END_ID)
    chunks = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(chunks, SEQUENCE_TOKENS, order=["doc_id", "piece", "ids_crc32"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk."""
    return place_documents(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the one-third evaluation holdout. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, fit_toxicity(docs, data_dir), keep_text=False)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(DOCUMENT_VOCABULARY)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    with_digests = encoded.withColumns(
        {"n_tokens": bpe.token_count("ids"), "ids_sha256": F.sha2("ids", 256)}
    )
    return (
        bpe.decode(with_digests, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, returning each cleaned text and its removed line count."""
    cleaned = remove_shared_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def _digest_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(parts, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, turns, loss_text, part_chars in conversation:
            turns_digest.update(
                "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += part_chars
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, decode the tokens, and return each conversation's sizes and digests.

    A conversation's parts must be hashed in order, but are streamed one at a time. Only conversations that extend
    past their first section span multiple tasks, so only those need a shuffle before hashing.
    """
    vocabulary = load_vocabulary(CHAT_VOCABULARY)
    multi_section_ids = broadcast_if_small(
        turns.filter(~chat.section_of_turn().eqNullSafe(0)).select("conv_id").distinct()
    )

    def format_and_decode(how: str) -> DataFrame:
        selected = join_null_safe(
            turns.select("conv_id", "turn", "role", "text"),
            multi_section_ids,
            ["conv_id"],
            how,
        )
        parts = chat.decode_conversations(
            chat.format_conversations(selected, vocabulary), vocabulary
        )
        return parts.withColumn("formatted", F.length("formatted"))

    def compute_digests(parts: DataFrame) -> DataFrame:
        texts = parts.select("conv_id", "turns", "loss_text", "formatted")
        return map_rows(texts, _digest_conversations, _CHAT_DIGEST_SCHEMA)

    repartitioned = format_and_decode("left_semi").repartition("conv_id")
    sorted_parts = repartitioned.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return compute_digests(format_and_decode("left_anti")).union(
        compute_digests(sorted_parts)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    archive_dir = new_work_dir(spark, "archives")
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.read_archives(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
