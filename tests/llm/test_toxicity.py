"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import pytest

from courtside.llm import queries, toxicity
from courtside.llm.lexicon import INSULTS, Lexicon, LexiconMatcher, fold
from tests.llm.corpus import (
    documents,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)

MATCHER = LexiconMatcher(
    Lexicon(
        {"idiot": 1, "loser": 2, "trash": 4, "go away": 8, "grok*": 16, "grokul": 32},
        ["trash can", "grokked"],
    )
)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("IDIOT!!! (idiot) idiot$$$ @idiot", 4),
        ("1d10t id!ot іdіоt ｉｄｉｏｔ id\u200biot", 5),
        ("l0s3r 1oser tra$h 7r45h", 12),
        ("ioser ldiot idiotic closer 1234", 0),
        ("go,\n away", 8),
        ("the tr4sh can holds trash", 4),
        ("grok groks grokul grokked", 48),
        ("", 0),
    ],
)
def test_sums_weights_of_matched_terms(text, weight):
    assert MATCHER.weigh(fold(text)) == weight


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher(Lexicon({})).weigh(["idiot"]) == 0


def test_score_increases_with_toxic_term_density_over_full_text(spark):
    texts = [
        None,
        "",
        random_text(1, 5000) + " idiot moron",
        random_text(1, 50) + " idiot moron",
    ]
    texts.append(random_text(1, 50_000) + " scum" * 2000)
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, texts[3]), (1, "")]), "score"
    )
    scores = [
        row.score for row in toxicity.score(docs_df, toxicity.ToxicityModel()).collect()
    ]
    assert (
        0 < scores[0] == scores[1] < scores[2] < 0.1
        and 0.9 < scores[3] == scores[5] < scores[4] <= 1
    )
    filtered_df = toxicity.reject_toxic(docs_df, toxicity.ToxicityModel(), 0.7)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (key, "extra") for key in (0, 1, 2, 1)
    ]


def test_fit_learns_words_and_stems_without_overfitting_to_duplicates(spark):
    clean = [(key, random_text(key, 100)) for key in range(300)]
    toxic = [
        (key, f"{random_text(key, 100)} zorgle blarg{chr(97 + key % 26)}")
        for key in range(300, 330)
    ]
    duplicates = [
        (key, f"bystander {random_text(0, 99)} zorgle zorgle")
        for key in range(330, 400)
    ]
    labels = [
        *((key, int(key >= 300)) for key in range(400)),
        (None, 1),
        (0, None),
        (300, 0),
        (999, 1),
    ]
    model = toxicity.fit(
        with_conflicting_columns(
            documents(spark, [*clean, *toxic, *duplicates, (1, None)]), "toxic"
        ),
        with_conflicting_columns(
            table(spark, "doc_id long, toxic int", labels), "text"
        ),
    )
    learned_terms = set(model.lexicon.weights) - set(INSULTS.weights)
    assert {"zorgle", "blarg*"} <= learned_terms and all(
        term.startswith(("zorg", "blar")) for term in learned_terms
    )
    test_df = documents(
        spark,
        [
            (1, f"{random_text(777, 80)} z0rgle blarglings"),
            (2, f"{random_text(778, 80)} bystander"),
        ],
    )
    assert [row.score > 0.7 for row in toxicity.score(test_df, model).collect()] == [
        True,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [(key, "words") for key, _ in labels])
    assert (
        toxicity.fit(docs_df, table(spark, "doc_id long, toxic int", labels))
        == toxicity.ToxicityModel()
    )


def test_held_out_f1_score(spark, data_dirs):
    labels = {
        row["doc_id"]: row["toxic"] for row in sample_rows(data_dirs["large"], "labels")
    }
    rows = queries.toxicity_scores(spark, data_dirs["large"]).collect()
    eval_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    f1 = 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs))
    assert len(eval_pairs) > 1000 and f1 > 0.95
