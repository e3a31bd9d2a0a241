"""Topic modelling for news articles."""

from functools import partial, reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.learning.clustering import fit_clusters
from courtside.operators.joins import join_group_summary
from courtside.operators.news import TEXT_FIELDS
from courtside.operators.ranking import top_k_per_group
from courtside.session import materialize, materialize_with_metrics, run_concurrently

_STOP_WORD_LANGUAGES = ("english", "spanish", "german", "french")

# Topic term filters: maximum document frequency within a language, and minimum share of lowercase occurrences.
_MAX_DOC_FREQUENCY = 0.4
_LOWER_CASE_SHARE = 0.1

_CLUSTER_MERGE_COSINE = 0.5
_LABEL_TERMS = 4


def tag_topics(
    archive: DataFrame, max_topics: int = 16, num_features: int = 2**14
) -> DataFrame:
    """Tag each article with a ``topic``, numbered by descending size, and a ``label`` of top headline terms.

    Articles in each language are grouped into ``max_topics`` clusters by their hashed TF-IDF vectors. Similar
    clusters are then merged, so the number of topics depends on the data. A term needs to occur in only two
    articles to be eligible. Articles with no eligible terms, such as withdrawn ones, get a null topic and label.
    """
    terms, metrics = materialize_with_metrics(
        _extract_topic_terms(archive), languages=F.collect_set("language")
    )
    if not metrics["languages"]:
        return archive.selectExpr(
            "article_id", "int(NULL) AS topic", "string(NULL) AS label"
        )

    by_language = (
        terms.filter(F.col("language") == language) for language in metrics["languages"]
    )
    fit_jobs = (
        partial(_cluster_articles, articles, max_topics, num_features)
        for articles in by_language
    )
    clustered = materialize(
        reduce(DataFrame.union, run_concurrently(archive.sparkSession, *fit_jobs))
    )
    # Safe to broadcast: at most ``max_topics`` rows per two-letter language code.
    tagged = clustered.join(
        F.broadcast(_rank_and_label_topics(clustered)), ["language", "subject"]
    )
    return archive.select("article_id").join(
        tagged.select("article_id", "topic", "label"), "article_id", "left"
    )


def _distinct_words(text: Column | str) -> Column:
    """Extract the distinct words of at least three letters, preserving case."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}{3,}"), 0))


def _extract_topic_terms(archive: DataFrame) -> DataFrame:
    """Extract each article's ``language`` and discriminative ``terms``, each with a ``weight`` for labelling.

    Words that are nearly always capitalised are excluded so that topics don't form around player or team names.
    """
    language = F.regexp_extract(F.lower(F.concat_ws("", "lang")), "[a-z]{2}", 0).alias(
        "language"
    )
    headline = _distinct_words(F.lower(F.concat_ws("", "title"))).alias("headline")
    articles = archive.select(
        "article_id",
        language,
        headline,
        _distinct_words(F.concat_ws(" ", *TEXT_FIELDS)).alias("all"),
    )
    word = F.lower("spelling")
    stop_words = {
        term
        for lang in _STOP_WORD_LANGUAGES
        for term in StopWordsRemover.loadDefaultStopWords(lang)
    }
    occurrences = materialize(
        articles.withColumn("spelling", F.explode("all"))
        .filter(~word.isin(*stop_words))
        .select(
            "article_id",
            "language",
            word.alias("word"),
            (word == F.col("spelling")).alias("is_lower"),
            F.array_contains("headline", word).alias("in_headline"),
        )
    )

    count = F.col("count")
    language_totals = archive.groupBy(language).agg(F.count("*").alias("total"))
    vocabulary = (
        occurrences.groupBy("language", "word")
        .agg(
            F.count("*").alias("count"),
            *(F.count_if(flag).alias(flag) for flag in ("is_lower", "in_headline"))
        )
        .join(F.broadcast(language_totals), "language")
        .filter(
            count.between(2, _MAX_DOC_FREQUENCY * F.col("total"))
            & (F.col("is_lower") >= _LOWER_CASE_SHARE * count)
        )
        .withColumn(
            "weight",
            F.log(F.col("total") / count) * (F.col("in_headline") + 1) / (count + 1),
        )
    )
    terms = join_group_summary(
        occurrences,
        vocabulary.select("language", "word", "weight", "count"),
        ["language", "word"],
    )
    return terms.groupBy("language", "article_id").agg(
        F.collect_set(F.struct("word", "weight")).alias("terms")
    )


def _cluster_articles(
    articles: DataFrame, max_topics: int, num_features: int
) -> DataFrame:
    """Add ``subject``, each article's cluster id after merging clusters by centroid cosine similarity."""
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=num_features, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    words = articles.withColumn("words", F.col("terms.word"))
    vectors = Pipeline(stages=stages).fit(words).transform(words)
    clusters = fit_clusters(vectors, "article_id", max_topics)

    norms = np.linalg.norm(clusters.centres, axis=1)
    merged_ids = np.arange(len(norms))
    is_similar = (
        clusters.centres @ clusters.centres.T
        > _CLUSTER_MERGE_COSINE * np.outer(norms, norms)
    )
    for i, j in np.argwhere(is_similar):
        merged_ids[merged_ids == merged_ids[j]] = merged_ids[i]
    return clusters.assign(vectors).select(
        *articles.columns, F.get(F.lit(merged_ids.tolist()), "cluster").alias("subject")
    )


def _rank_and_label_topics(clustered: DataFrame) -> DataFrame:
    """Assign each cluster a ``topic`` number by descending size and a ``label`` of its highest-weighted terms."""
    keys = ["language", "subject"]
    weights = (
        clustered.select(*keys, F.inline("terms"))
        .groupBy(*keys, "word")
        .agg(F.sum("weight").alias("weight"))
    )
    top_terms = top_k_per_group(
        weights, keys, [F.round("weight", 6).desc(), "word"], _LABEL_TERMS
    )
    label = F.array_join(
        F.array_sort(F.collect_list(F.struct("position", "word")))["word"], ", "
    )
    labelled = (
        clustered.groupBy(*keys)
        .count()
        .join(top_terms.groupBy(*keys).agg(label.alias("label")), keys)
    )
    return labelled.withColumn(
        "topic", F.row_number().over(Window.orderBy(F.desc("count"), *keys)) - 1
    )
