"""Score text toxicity by lexicon term density, and learn the lexicon from labelled texts."""

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.lexicon import INSULTS, Lexicon, LexiconMatcher, fold
from courtside.llm.tables import derive_column, clean_text, iter_rows
from courtside.session import materialize_with_metrics, store

# Lower bound on the word count, so that a single match doesn't dominate the score of a short text.
_MIN_TEXT_LENGTH = 100
# Smoothing added to every density. Avoids log(0) and dampens the effect of an isolated match in a long text.
_BACKGROUND_DENSITY = 0.002
_BINS_PER_LOG_UNIT = 20

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 64
_WORDS_PER_FLUSH = 2**19
# Toxic-to-clean frequency ratios a term needs to be included and to get full weight, respectively.
_LEAST_RATIO, _FULL_RATIO = 12, 100
# Minimum log-likelihood ratio. About one in ten million terms reaches it by chance.
_MIN_TERM_EVIDENCE = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic curve that maps a text's log term density to a probability.

    The default curve scores 0.5 for a text with about one full-weight term per 130 words.
    """

    lexicon: Lexicon = INSULTS
    midpoint: float = math.log(0.01)
    slope: float = 4.0


def _make_log_density_fn(
    lexicon: Lexicon, tokenize: Callable[[str], list[str]]
) -> Callable[[str], float]:
    matcher = LexiconMatcher(lexicon)

    def log_density(text: str) -> float:
        words = tokenize(text)
        return math.log(
            _BACKGROUND_DENSITY
            + matcher.weigh(words) / max(len(words), _MIN_TEXT_LENGTH)
        )

    return log_density


def _make_scorer(model: ToxicityModel) -> Callable[[str], float]:
    log_density = _make_log_density_fn(model.lexicon, fold)
    return (
        lambda text: (
            1 + math.tanh(model.slope * (log_density(text) - model.midpoint) / 2)
        )
        / 2
    )


def score(
    docs: DataFrame, model: ToxicityModel, text: str = "text", *, keep_text: bool = True
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that ``text`` as a whole is toxic.

    The score depends only on the text. Null texts, empty texts and texts with no matching term get the minimum
    score. All rows are kept, including duplicates, and an existing ``score`` is overwritten. Does not shuffle.
    """
    field = pa.field("score", pa.float64())
    return derive_column(
        docs,
        clean_text(text),
        field,
        lambda: _make_scorer(model),
        drop=[] if keep_text else [text],
    )


def reject_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`score` is below ``threshold``, leaving the columns unchanged."""
    scored = score(docs.select(F.struct("*").alias("row")), model, f"row.{text}")
    return scored.filter(F.col("score") < threshold).select("row.*")


def _normalize_example(text: str) -> tuple[str, str]:
    words = fold(text)
    return " ".join(words), " ".join(heapq.nlargest(4, words, key=len))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return normalized ``words`` and ``toxic`` labels, deduplicated per label by each text's longest words."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels, metrics = materialize_with_metrics(valid_labels, rows=F.count("*"))
    # Pre-filter by hash bucket so that the number of rows the tasks send to the limit is also bounded.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, metrics["rows"])))
    sample = (
        valid_labels.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    field = pa.field(
        "example", pa.struct({"words": pa.string(), "longest": pa.string()})
    )
    normalized = derive_column(
        labelled,
        clean_text("text"),
        field,
        lambda: _normalize_example,
        drop=["doc_id", "text"],
    )
    deduped = normalized.groupBy("toxic", F.xxhash64("example.longest")).agg(
        F.min("example.words").alias("words")
    )
    return store(deduped.select("words", "toxic"), "toxicity-examples")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word in a partition's toxic and clean examples."""
    counts = {True: Counter(), False: Counter()}

    def flush(is_toxic: bool) -> pa.RecordBatch:
        word_counts, counts[is_toxic] = counts[is_toxic], Counter()
        doc_freqs = np.fromiter(word_counts.values(), np.int64, len(word_counts))
        words = pa.array(list(word_counts), pa.string())
        return pa.record_batch(
            {
                "word": words,
                "toxic": doc_freqs * is_toxic,
                "clean": doc_freqs * (not is_toxic),
            }
        )

    for words, is_toxic in iter_rows(batches):
        counts[is_toxic].update(set(words.split()))
        if len(counts[is_toxic]) > _WORDS_PER_FLUSH:
            yield flush(is_toxic)
    yield from map(flush, (True, False))


def _times_log_ratio(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words and stems significantly overrepresented in toxic examples, weighted by log frequency ratio."""
    totals = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = examples.mapInArrow(_count_words, "word string, toxic long, clean long")
    words = store(
        counts.filter(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*totals),
        "toxicity-words",
    )
    total_toxic, total_clean = words.agg(*totals).first()
    if not total_toxic or not total_clean:
        return {}

    stems = [
        F.expr(f"if(length(word) > {size}, left(word, {size}) || '*', NULL)")
        for size in _STEM_LENGTHS
    ]
    terms = (
        words.withColumn("term", F.explode(F.array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*totals)
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    p_toxic = total_toxic / (total_toxic + total_clean)
    ratio = (toxic / total_toxic) / ((clean + 1) / total_clean)
    llr = _times_log_ratio(toxic, (toxic + clean) * p_toxic) + _times_log_ratio(
        clean, (toxic + clean) * (1 - p_toxic)
    )
    significant_terms = terms.filter(
        (ratio >= _LEAST_RATIO) & (llr >= _MIN_TERM_EVIDENCE)
    )
    top_terms = significant_terms.orderBy(llr.desc(), "term").limit(max_terms)
    return dict(
        top_terms.select(
            "term", F.least(F.lit(1.0), F.log(ratio) / math.log(_FULL_RATIO))
        ).collect()
    )


def _calibrate(examples: DataFrame, prior: ToxicityModel) -> ToxicityModel:
    """Fit the logistic curve to a histogram of the examples' log densities, regularized towards ``prior``."""
    field = pa.field("level", pa.float64())
    log_densities = derive_column(
        examples,
        F.col("words"),
        field,
        lambda: _make_log_density_fn(prior.lexicon, str.split),
        drop=["words"],
    )
    binned = log_densities.groupBy(
        F.round(F.col("level") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    )
    bins, n_docs, n_toxic = (
        np.array(sorted(binned.agg(F.count("*"), F.count_if("toxic")).collect()))
        .reshape(-1, 3)
        .T
    )
    if n_toxic.sum() in (0, n_docs.sum()):
        return prior

    features = np.column_stack([np.ones(len(bins)), bins - prior.midpoint])
    prior_coefs = coefs = np.array([0.0, prior.slope])

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            n_docs @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + np.sum((candidate - prior_coefs) ** 2) / 2
        )

    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * n_docs * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (n_toxic - n_docs * probs) - (coefs - prior_coefs)
        )
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
    bias, slope = coefs.tolist()
    return (
        ToxicityModel(prior.lexicon, prior.midpoint - bias / slope, slope)
        if slope > 0
        else prior
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = INSULTS,
    *,
    max_examples: int = 200_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend ``seed`` with terms learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), and calibrate.

    Up to ``max_examples`` labels are sampled by id hash and broadcast, and the ``max_terms`` most significant
    terms are added. Label rows with a null are ignored, and an id with conflicting labels is treated as toxic.
    Texts are deduplicated. If either class has no examples, the default model for ``seed`` is returned.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    lexicon = Lexicon(
        {**seed.weights, **_learn_terms(examples, max_terms)}, seed.exceptions
    )
    return _calibrate(examples, ToxicityModel(lexicon))
