"""Strict JSON parsing for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courtside.functions.numbers import cast_number
from courtside.functions.once import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as the SQL type ``schema``. Return null unless the entire string is valid JSON of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input. To detect
    both, the input is wrapped in a single-element array inside an object with exactly two keys derived from the
    input's hash. Input that injects an element or key fails validation, and input that closes the envelope early
    cannot forge the keys.
    """

    def parse(digest: Column) -> Column:
        envelope = F.concat(
            *map(
                F.lit,
                ('{"sealed":{"', digest, '":[', text, '\n],"/', digest, '":null}}'),
            )
        )
        options = {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"}

        def extract_payload(parsed: Column) -> Column:
            values = F.get(F.map_values(parsed["sealed"]), 0)
            has_expected_keys = F.map_keys(parsed["sealed"]) == F.array(
                digest, F.concat(F.lit("/"), digest)
            )
            return F.when(
                parsed["corrupt"].isNull() & has_expected_keys & (F.size(values) == 1),
                values[0],
            )

        return let(
            F.from_json(
                envelope,
                f"sealed map<string, array<{schema}>>, corrupt string",
                options,
            ),
            extract_payload,
        )

    return let(F.md5(text), parse)


def json_path_cast(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a column of JSON objects with one typed column per field of ``schema``.

    Keys are case-sensitive, missing keys become null, and bigint fields use the same rounding as table loads.
    """
    bigint_columns = [field.name for field in schema if field.dataType == LongType()]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in bigint_columns else f
            for f in schema
        ]
    )
    parsed = df.withColumn(
        "_record", F.from_json(column, read_schema, STRICT_JSON)
    ).drop(column)
    return cast_number(parsed.select("*", "_record.*").drop("_record"), bigint_columns)
