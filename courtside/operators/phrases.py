"""Exact phrase matching that scales with the number and length of both texts and phrases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import as_phrase
from courtside.operators.joins import prefiltered_join
from courtside.session import materialize


def find_phrases(
    texts: DataFrame, keys: Sequence[str], phrases: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per (text, phrase) pair where the phrase's words occur consecutively in the text.

    ``texts`` must have a ``text`` column and be unique on ``keys``; its other columns are preserved. ``phrases``
    must have a ``phrase`` column normalised by :func:`as_phrase`. Phrases under ``min_words`` words never match.

    Each n-gram of ``min_words`` words is joined to the phrase prefixes. This fully matches phrases of exactly
    that length; longer phrases are checked only at the positions where their prefix matched.
    """
    valid_phrases = (
        phrases.select("phrase", F.size(F.split("phrase", " ")).alias("_length"))
        .filter((F.col("phrase") != "") & (F.col("_length") >= min_words))
        .distinct()
    )
    prefixes = valid_phrases.select(
        F.substring_index("phrase", " ", min_words).alias("phrase"), "_length"
    ).distinct()

    passthrough_cols = [name for name in texts.columns if name != "text"]
    words = F.split(as_phrase(F.col("text")), " ").alias("_words")
    ngrams = (
        texts.select(*passthrough_cols, words)
        .select(
            *passthrough_cols,
            F.posexplode(_ngrams(F.col("_words"), min_words)).alias("_start", "_run")
        )
        .select(*passthrough_cols, "_start", F.concat_ws(" ", "_run.*").alias("phrase"))
    )
    prefix_matches = materialize(prefiltered_join(ngrams, prefixes, ["phrase"]))

    candidate_spans = (
        prefix_matches.filter(F.col("_length") > min_words)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("_start", "_length")).alias("_places"))
    )
    longer_matches = (
        prefiltered_join(texts, candidate_spans, keys)
        .select(*passthrough_cols, "_places", words)
        .select(
            *passthrough_cols,
            F.explode(F.array_distinct(F.transform("_places", _ngram_at))).alias(
                "phrase"
            )
        )
        .join(valid_phrases, "phrase", "left_semi")
    )
    min_length_matches = prefix_matches.filter(F.col("_length") == min_words).select(
        *passthrough_cols, "phrase"
    )
    return min_length_matches.unionByName(longer_matches).distinct()


def _ngrams(words: Column, n: int) -> Column:
    num_ngrams = F.greatest(F.size(words) - n + 1, F.lit(0))
    return F.arrays_zip(*(F.slice(words, start + 1, num_ngrams) for start in range(n)))


def _ngram_at(place: Column) -> Column:
    # Look up words by index, because a slice inside a lambda copies the whole text each time.
    indexes = F.sequence(place["_start"], place["_start"] + place["_length"] - 1)
    return F.array_join(F.transform(indexes, lambda index: F.get("_words", index)), " ")
