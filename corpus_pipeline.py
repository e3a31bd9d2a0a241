"""Corpus preprocessing pipeline: toxicity filtering, line deduplication, near-deduplication and sequence packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import line_dedup, queries, simhash, toxicity
from courtside.llm.tables import columns_except, read_table
from courtside.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labels in ``sf_dir``. Null texts are kept."""
    return toxicity.reject_toxic(
        docs, queries.fit_toxicity(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in earlier documents and recompute ``n_chars``.

    Documents with every line removed are dropped. Those with none removed, including null and empty texts,
    pass through unchanged.
    """
    metadata = F.struct(*columns_except(docs, but=["text"])).alias("row")
    cleaned = line_dedup.remove_shared_blocks(docs.select("doc_id", "text", metadata))
    is_changed = F.size("removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    filtered = cleaned.filter(~is_changed | (F.col("text") != ""))
    return filtered.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. A null or empty text yields only its end token."""
    return queries.place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
