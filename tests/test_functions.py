"""Tests for row-level functions. Malformed strings are synthetic test data."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions.dates import (
    news_date_window,
    season_labels,
    season_of,
    utc_time,
)
from courtside.functions.json_text import json_path_cast, parse_json_strict
from courtside.functions.numbers import cast_number, whole_number
from courtside.functions.ratios import recompute_ratios, rename_ratio_columns
from courtside.functions.text import (
    as_phrase,
    contains_keyword,
    csv_fields,
    truncate_content,
)
from tests.rows import line, table

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_long_content_is_truncated_before_last_period(spark):
    cases = {
        None: None,
        "": "",
        "a" * 100 + "." + "b" * 99: "a" * 100 + "." + "b" * 99,
        "a" * 201: "a" * 199,
        "a" * 50 + "." + "b" * 200: "a" * 50,
        "." + "a" * 250: "",
        "a" * 198 + "." + "b" * 10: "a" * 198,
        "a" * 199 + "." + "b" * 10: "a" * 199,
        "a.\nb." + "c" * 250: "a.\nb",
        "\U0001f3c0" * 201: "\U0001f3c0" * 199,
    }
    truncated_df = truncate_content(
        spark.createDataFrame([(text,) for text in cases], "content string")
    )
    assert [row.content for row in truncated_df.collect()] == list(cases.values())
    assert truncate_content(truncated_df).collect() == truncated_df.collect()


def test_timestamps_convert_to_utc_or_null_if_invalid(spark):
    cases = {
        "2024-06-20T12:34:56+02:00": datetime(2024, 6, 20, 10, 34, 56),
        "2024-06-20T23:00:00.25-05:30": datetime(2024, 6, 21, 4, 30, 0, 250000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
        **dict.fromkeys(
            ["2023-02-29T00:00:00Z", "2024-06-20", "2024-06-20T12:34:56Z\n", "", None]
        ),
    }
    assert apply_to_values(spark, utc_time, cases) == list(cases.values())


def test_season_labels_handle_century_rollover(spark):
    labels = dict(season_labels(spark).collect())
    assert (len(labels), labels[1984], labels[1999], labels[2022]) == (
        39,
        "1984-85",
        "1999-00",
        "2022-23",
    )


def test_season_starts_on_august_first(spark):
    assert apply_to_values(
        spark, season_of, [date(2023, 7, 31), date(2023, 8, 1)], "date"
    ) == ["2022-23", "2023-24"]


def test_news_window_covers_given_and_previous_day(spark):
    window = news_date_window(spark.range(1), F.lit(date(2024, 3, 1))).first()
    assert (window.window_start, window.window_end) == (
        date(2024, 2, 29),
        date(2024, 3, 1),
    )


@few_examples
@given(
    st.lists(
        st.decimals(-(10**19), 10**19, places=1) | st.integers().map(Decimal),
        min_size=20,
    )
)
def test_whole_number_rounds_halves_away_from_zero_within_64_bits(spark, numbers):
    rounded = [int(number.to_integral_value(ROUND_HALF_UP)) for number in numbers]
    expected = [number if -(2**63) <= number < 2**63 else None for number in rounded]
    assert apply_to_values(spark, whole_number, map(str, numbers)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_number_error_includes_column_name(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame([("1", "DNP")], "gp string, pts string")
    with pytest.raises(PySparkException, match="column pts: DNP"):
        cast_number(df, ["gp", "pts"]).collect()


def test_rounded_ratios_are_recomputed_from_counting_stats(spark):
    exact_df = recompute_ratios(
        table(spark, "player_seasons", [line(2, gp=4, pts=106, fgm=50, fga=125)])
    )
    rounded_df = cast_number(exact_df, ["ppg", "fg_percent", "fg3_percent"])
    assert rounded_df.select("ppg", "fg_percent", "fg3_percent").first() == (
        27,
        0,
        None,
    )
    assert recompute_ratios(rounded_df).select(
        "ppg", "fg_percent", "fg3_percent"
    ).first() == (26.5, 0.4, None)


def test_box_score_headers_map_to_column_names(spark):
    raw_df = spark.createDataFrame([(1, 0.5, 0.4, 0.9)], ["gp", "FG%", "3P%", "FT%"])
    assert rename_ratio_columns(raw_df).columns == [
        "gp",
        "fg_percent",
        "fg3_percent",
        "ft_percent",
    ]


def test_keyword_match_is_literal_and_case_insensitive(spark):
    texts = ["the 3X3 (ÉLITE).", "3x3 élite.", None]
    assert apply_to_values(
        spark, lambda text: contains_keyword(text, "3x3 (élite)."), texts
    ) == [True, False, None]


def test_phrases_keep_accents_and_digits_but_not_case_or_punctuation(spark):
    assert apply_to_values(spark, as_phrase, [" ŽAN_Öz, 3rd! ", "?!", None]) == [
        "žan öz 3rd",
        "",
        None,
    ]


@few_examples
@given(st.lists(st.lists(st.text('a ",\\é'), min_size=1, max_size=6), min_size=20))
def test_csv_fields_parses_standard_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply_to_values(spark, csv_fields, buffer.getvalue().splitlines()) == records


def test_csv_fields_parses_very_long_quoted_field(spark):
    assert apply_to_values(spark, csv_fields, ['1,"' + 'a"",' * 50_000 + '"']) == [
        ["1", 'a",' * 50_000]
    ]


def test_parse_json_strict_accepts_only_complete_valid_json(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1',
        '{"a": 1}}',
        "{'a': 1}",
        '{"b": NaN, "a": 1}',
        "",
        None,
    ]
    malformed += [
        '{"a": 1},"x":1',
        '{"a": 1},"complete":true}<html>',
        '{"a": 1},{"a": 1}',
        '{"a": 1}],"x":[{"a": 1}',
    ]
    malformed += ['{"a": 1}]},"sealed":{"x":[{"a": 1}', '{"a": 1}],"x":null}}']
    parsed = apply_to_values(
        spark,
        lambda text: parse_json_strict(text, "struct<a: int>"),
        [' {"a":\n1} ', *malformed],
    )
    assert parsed == [(1,), *[None] * len(malformed)]


def test_parse_json_strict_matches_reference_parser_on_fuzzed_input(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    rng, texts = random.Random(1), []
    insertions = [
        *'{}[]",:\\ \n\t\x0b\x00/0-.eE+x\ufeff',
        "",
        "",
        "null",
        "NaN",
        ',"x":1',
        "]}",
        "\\u12",
        "/**/",
    ]
    for _ in range(5000):
        text = r'{"k": [1, -2.5e3, {"m": "q\"\u00e9"}, true], "n": {"o": null}}'
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(insertions)
                + text[offset + rng.randint(0, 2) :]
            )
        texts.append(text)
    accepted = apply_to_values(
        spark,
        lambda text: parse_json_strict(text, "struct<absent: int>").isNotNull(),
        texts,
    )
    assert [
        text
        for text, is_accepted in zip(texts, accepted)
        if is_accepted != is_json_object(text)
    ] == []
    assert 200 < sum(accepted) < 4000


def test_json_fields_are_extracted_by_exact_key_and_cast(spark):
    records_df = spark.createDataFrame(
        [(7, '{"ID": 2544, "PTS": "26.5", "gp": 3}')], "file_id int, record string"
    )
    extracted_df = json_path_cast(
        records_df, "record", StructType.fromDDL("ID string, PTS bigint, GP bigint")
    )
    assert extracted_df.first().asDict() == {
        "file_id": 7,
        "ID": "2544",
        "PTS": 27,
        "GP": None,
    }
