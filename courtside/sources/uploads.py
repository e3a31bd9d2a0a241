"""Parse and validate files uploaded by regional desks.

Each upload is one row, so its records are parsed and validated as an array within that row. Accepting or
rejecting a whole file therefore requires no shuffle.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from courtside.functions.json_text import parse_json_strict
from courtside.functions.numbers import whole_number
from courtside.functions.once import let, with_column_once
from courtside.functions.text import csv_fields, null_if_token, split_lines
from courtside.schemas import PLAYER_STATS_SCHEMA, RAW_TABLE_SCHEMAS
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.landing import field_name

UPLOAD_FEEDS = ("player_stats", "top_100", "scores")
ACCEPTED_STATUSES = ("ok", "empty")

_CSV_NUMBER = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
_JSON_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Fast path for the common case: three unquoted strings and 17 integers need no per-field validation.
_PLAIN_CSV_LINE = r'\A(?:[^",]*+,){2}[^",]*+(?:,-?[0-9]{1,18}+){17}\z'


def _split_columns(feed: str) -> tuple[list[str], list[str]]:
    """Split a raw table's column names into string columns and numeric columns."""
    numeric_cols = [
        field.name for field in RAW_TABLE_SCHEMAS[feed] if field.dataType == LongType()
    ]
    return [
        name for name in RAW_TABLE_SCHEMAS[feed].names if name not in numeric_cols
    ], numeric_cols


def _record(texts: Column, numbers: Column, fault: Column | None = None) -> Column:
    """Build a parsed record struct. ``fault`` is the validation error, or null if the record is valid."""
    return F.struct(
        texts.alias("texts"),
        numbers.alias("numbers"),
        F.lit(fault).cast("string").alias("fault"),
    )


def _build_validated_record(
    texts: Column, numeric_strings: Column, pattern: str, has_valid_field_count: Column
) -> Column:
    """Build a record with numbers parsed from ``numeric_strings``, each of which must be null or match ``pattern``."""

    def validate(raw_values: Column, numbers: Column) -> Column:
        has_invalid_number = F.size(F.array_compact(numbers)) < F.size(
            F.array_compact(raw_values)
        )
        return _record(
            texts,
            numbers,
            F.when(~has_valid_field_count, "wrong_width").when(
                has_invalid_number, "bad_number"
            ),
        )

    def parse_and_validate(raw_values: Column) -> Column:
        numbers = F.transform(
            raw_values, lambda text: F.when(text.rlike(pattern), whole_number(text))
        )
        return let(numbers, lambda parsed_numbers: validate(raw_values, parsed_numbers))

    return let(numeric_strings, parse_and_validate)


def _parse_stats_record(
    fields: Column,
    has_valid_field_count: Column,
    skip_validation: Column | bool = False,
) -> Column:
    """Parse a record from CSV fields given in ``player_stats`` column order."""
    text_count, number_count = map(len, _split_columns("player_stats"))
    texts = F.transform(F.slice(fields, 1, text_count), null_if_token)
    numeric_strings = F.slice(fields, text_count + 1, number_count)
    validated = _build_validated_record(
        texts,
        F.transform(numeric_strings, null_if_token),
        _CSV_NUMBER,
        has_valid_field_count,
    )
    return F.when(
        F.lit(skip_validation), _record(texts, numeric_strings.cast("array<bigint>"))
    ).otherwise(validated)


def _data_lines(body: Column) -> Column:
    return F.filter(split_lines(body), lambda line, index: (index > 0) & (line != ""))


def _parse_csv_records(body: Column) -> Column:
    def parse_line(line: Column) -> Column:
        field_count = len(PLAYER_STATS_SCHEMA)
        skip_validation = line.rlike(_PLAIN_CSV_LINE)
        return let(
            csv_fields(line),
            lambda fields: _parse_stats_record(
                fields, F.size(fields) == field_count, skip_validation
            ),
        )

    return F.transform(_data_lines(body), parse_line)


def _normalize_json_number(value: Column) -> Column:
    """Cast a JSON value to a string, expanding scientific notation in JSON numbers but not in JSON strings."""
    text = value.cast("string")
    has_exponent = text.contains("E") & (F.schema_of_variant(value) == "DOUBLE")
    return F.coalesce(F.when(has_exponent, whole_number(text).cast("string")), text)


def _parse_json_records(body: Column, feed: str) -> Column:
    """Parse records from a JSON array or JSON Lines body, returning null if it is neither."""
    text_keys, number_keys = (
        [field_name(feed, name) for name in names] for names in _split_columns(feed)
    )
    is_array = body.rlike(r"\A\s*\[")
    lines = F.filter(split_lines(body), lambda line: line.rlike(r"\S"))

    def parse_as(
        number_type: str, make_record: Callable[[Column, Column], Column]
    ) -> Column:
        def to_record(item: Column) -> Column:
            return make_record(
                *(
                    F.array(*(item[key] for key in keys))
                    for keys in (text_keys, number_keys)
                )
            )

        fields = [f"{key}: string" for key in text_keys] + [
            f"{key}: {number_type}" for key in number_keys
        ]
        schema = f"struct<{', '.join(fields)}>"
        parsed_lines = F.transform(lines, lambda line: parse_json_strict(line, schema))
        parsed = F.when(
            is_array, parse_json_strict(body, f"array<{schema}>")
        ).otherwise(parsed_lines)
        return let(
            parsed,
            lambda items: F.when(
                F.forall(items, F.isnotnull), F.transform(items, to_record)
            ),
        )

    def validate_record(texts: Column, values: Column) -> Column:
        return _build_validated_record(
            texts,
            F.transform(values, _normalize_json_number),
            _JSON_NUMBER,
            F.lit(True),
        )

    # Most files have only integers in their numeric fields. Only the rest are reparsed and validated per value.
    return F.coalesce(parse_as("bigint", _record), parse_as("variant", validate_record))


def check_uploads(
    uploads_df: DataFrame, feeds: tuple[str, ...] = UPLOAD_FEEDS
) -> DataFrame:
    """Parse and validate each upload that belongs to one of ``feeds``.

    Adds ``parsed`` (the array of records), ``records``, ``bad_records``, ``first_bad`` and ``status``.
    The status is the first match among ``invalid_json``, ``wrong_width``, ``bad_number``, ``empty`` and ``ok``.
    The raw ``body`` is kept only for uploads that are not ``ok``.
    """
    body = F.col("body")
    parse_exprs = (
        F.when(
            F.col("feed") == feed,
            (
                _parse_csv_records(body)
                if feed == "player_stats"
                else _parse_json_records(body, feed)
            ),
        )
        for feed in feeds
    )
    filtered_df = repartition_small_scan(uploads_df.filter(F.col("feed").isin(*feeds)))
    parsed_df = with_column_once(filtered_df, "parsed", F.coalesce(*parse_exprs))

    errors = F.col("parsed.fault")
    status = (
        F.when(F.isnull("parsed"), "invalid_json")
        .when(F.array_contains(errors, "wrong_width"), "wrong_width")
        .when(F.array_contains(errors, "bad_number"), "bad_number")
        .when(F.size("parsed") == 0, "empty")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {
            "body": F.when(status != "ok", body),
            "status": status,
            "records": F.array_size("parsed").cast("bigint"),
            "bad_records": F.array_size(F.array_compact(errors)).cast("bigint"),
            "first_bad": F.nullifzero(
                F.array_position(F.transform(errors, F.isnotnull), True)
            ),
        }
    )


def _typed_columns(feed: str) -> list[str]:
    string_cols, numeric_cols = _split_columns(feed)
    accessors = {name: f"texts[{index}]" for index, name in enumerate(string_cols)}
    accessors |= {name: f"numbers[{index}]" for index, name in enumerate(numeric_cols)}
    return [
        f"record.{accessors[name]} AS {name}" for name in RAW_TABLE_SCHEMAS[feed].names
    ]


def get_accepted_records(
    validated_df: DataFrame, feed: str, *extra_cols: str
) -> DataFrame:
    """Explode ``ok`` uploads of ``feed`` into ``file_id``, ``extra_cols``, ``record_no`` and the typed columns."""
    accepted_df = validated_df.filter(
        (F.col("feed") == feed) & (F.col("status") == "ok")
    )
    records_df = accepted_df.select(
        "file_id", *extra_cols, F.posexplode("parsed").alias("index", "record")
    )
    return records_df.selectExpr(
        "file_id", *extra_cols, "index + 1 AS record_no", *_typed_columns(feed)
    )


def parse_stats_by_header(uploads_df: DataFrame) -> DataFrame:
    """Parse every data line of the ``player_stats`` uploads, mapping fields to columns by each file's header.

    Header names are case-insensitive and may be in any order. Invalid lines have a ``fault`` and keep their raw text.
    """
    first_line = F.regexp_replace(F.substring_index("body", "\n", 1), r"\r\z", "")
    header = csv_fields(
        F.translate(first_line, string.ascii_lowercase, string.ascii_uppercase)
    )
    field_indices_sql = ", ".join(
        f"greatest(array_position(header, '{field_name('player_stats', name)}'),"
        f" array_position(header, '{name.upper()}'))::int - 1"
        for name in PLAYER_STATS_SCHEMA.names
    )
    lines_df = (
        repartition_small_scan(uploads_df.filter(F.col("feed") == "player_stats"))
        .select(
            "file_id", header.alias("header"), _data_lines(F.col("body")).alias("lines")
        )
        .selectExpr(
            "file_id",
            "size(header) AS width",
            f"array({field_indices_sql}) AS places",
            "lines",
        )
        .select("file_id", "width", "places", F.explode_outer("lines").alias("line"))
        .filter(F.isnotnull("line"))
        .withColumn("fields", csv_fields(F.col("line")))
        .withColumn(
            "bound", F.transform("places", lambda index: F.get("fields", index))
        )
        .withColumn(
            "record",
            _parse_stats_record(F.col("bound"), F.size("fields") == F.col("width")),
        )
    )
    return lines_df.selectExpr(
        "file_id",
        *_typed_columns("player_stats"),
        "record.fault",
        "if(record.fault IS NULL, NULL, line) AS line",
    )
