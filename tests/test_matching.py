"""Tests that compare phrase search and nearest-neighbour search with brute-force results."""

from random import Random

import numpy as np
import pytest

from courtside.operators.neighbours import nearest_neighbours
from courtside.operators.phrases import find_phrases
from tests.compare import assert_rows


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("min_words", [1, 2])
def test_find_phrases_returns_all_overlapping_matches(
    spark, configure, min_words, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    rng = Random(1)

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "b", "ab", "é"], k=num_words))

    texts = [
        None,
        "",
        *(generate_text(rng.randrange(12)) for _ in range(60)),
        "z " * 20_000 + "far end here",
    ]
    phrases = [
        None,
        "",
        "far end here",
        *(generate_text(rng.randint(1, 6)) for _ in range(60)),
    ]
    matches_df = find_phrases(
        spark.createDataFrame(enumerate(texts), "id int, text string"),
        ["id"],
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string"),
        min_words,
    )
    eligible_phrases = {
        phrase for phrase in phrases if phrase and len(phrase.split()) >= min_words
    }
    expected = [
        (n, phrase)
        for n, text in enumerate(texts)
        for phrase in eligible_phrases
        if f" {phrase} " in f" {text} "
    ]
    assert_rows(matches_df, expected)


def make_point_cloud(shape: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 3))
    if shape == "correlated":
        points[:, 1] = points[:, 0] + 0.01 * points[:, 1]
        points[0] = 50
    elif shape == "a third identical":
        points[::3] = points[0]
    elif shape == "lattice with a constant axis":
        points = np.round(points * [0, 3, 3])
    return points[: {"three": 3, "one": 1}.get(shape)]


@pytest.mark.parametrize(
    "shape",
    ["correlated", "a third identical", "lattice with a constant axis", "three", "one"],
)
def test_nearest_neighbours_are_exact(spark, shape):
    points = make_point_cloud(shape)
    rows = [(key, *map(float, point)) for key, point in enumerate(points)]
    points_df = spark.createDataFrame(rows, "key bigint, x double, y double, z double")

    expected = []
    for key, point in enumerate(points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        neighbours = sorted(
            (float(distance), other_key)
            for other_key, distance in enumerate(distances)
            if other_key != key
        )
        expected += [
            (key, rank, other_key, distance)
            for rank, (distance, other_key) in enumerate(neighbours[:4], start=1)
        ]
    assert_rows(
        nearest_neighbours(points_df, "key", ["x", "y", "z"], 4, cell_points=6),
        expected,
    )
