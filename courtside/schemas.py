"""Column lists and schemas for the input tables and the warehouse's raw tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from courtside.settings import PipelineVariant

# Additive box-score totals, in the column order used by files and tables.
COUNTERS = tuple(
    "gp mins fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk tov pf pts".split()
)

# Each ratio maps to its numerator and denominator columns.
PER_GAME_RATES = {
    "ppg": ("pts", "gp"),
    "apg": ("ast", "gp"),
    "rpg": ("reb", "gp"),
    "bpg": ("blk", "gp"),
    "spg": ("stl", "gp"),
}
SHOOTING_RATIOS = {
    "fg_percent": ("fgm", "fga"),
    "fg3_percent": ("fg3m", "fg3a"),
    "ft_percent": ("ftm", "fta"),
}
RATIOS = (*PER_GAME_RATES, *SHOOTING_RATIOS)

SIDES = ("home", "away")
BEST_PLAYER_STATS = ("points", "rebounds", "assists")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _best_player(side: str) -> list[StructField]:
    stat_columns = (f"{side}_best_player_{stat}" for stat in BEST_PLAYER_STATS)
    return _fields(StringType(), f"{side}_best_player_name") + _fields(
        LongType(), *stat_columns
    )


SCORES_SCHEMA = StructType(
    _fields(StringType(), "game_id", "home_team", "away_team")
    + _fields(LongType(), "home_score", "away_score")
    + _best_player("home")
    + _best_player("away")
)
NEWS_SCHEMA = StructType(
    _fields(StringType(), "title", "description", "url", "news_source")
    + _fields(TimestampNTZType(), "published_at")
    + _fields(StringType(), "author", "content")
)
_STAT_LINE_FIELDS = _fields(StringType(), "player", "team") + _fields(
    LongType(), *COUNTERS
)
PLAYER_STATS_SCHEMA = StructType(_fields(StringType(), "player_id") + _STAT_LINE_FIELDS)
TOP_100_SCHEMA = StructType(
    _fields(StringType(), "player_id")
    + _fields(LongType(), "season_rank")
    + _STAT_LINE_FIELDS
)

RAW_TABLE_SCHEMAS = {
    "scores": SCORES_SCHEMA,
    "news": NEWS_SCHEMA,
    "player_stats": PLAYER_STATS_SCHEMA,
    "top_100": TOP_100_SCHEMA,
}
STATS_TABLES = ("player_stats", "top_100")


def get_raw_schema(
    table: str, variant: PipelineVariant = PipelineVariant.ELT
) -> StructType:
    """Return a raw table's schema. In the ETL variant, stats tables also store the ratios as integers."""
    schema = RAW_TABLE_SCHEMAS[table]
    if variant == PipelineVariant.ETL and table in STATS_TABLES:
        return StructType(schema.fields + _fields(LongType(), *RATIOS))
    return schema


_FETCHED_AT_FIELDS = _fields(TimestampNTZType(), "fetched_at")
_PAYLOAD_SCHEMA = StructType(
    _fields(LongType(), "fetch_id")
    + _fields(DateType(), "run_date")
    + _FETCHED_AT_FIELDS
    + _fields(StringType(), "payload")
)

INPUT_TABLE_SCHEMAS = {
    "player_seasons": StructType(
        _fields(LongType(), "player_id")
        + _fields(StringType(), "season", "season_type")
        + _STAT_LINE_FIELDS
        + _FETCHED_AT_FIELDS
    ),
    "game_snapshots": StructType(
        SCORES_SCHEMA.fields
        + _fields(IntegerType(), "game_status")
        + _fields(DateType(), "game_date")
        + _FETCHED_AT_FIELDS
    ),
    "scoreboard_payloads": _PAYLOAD_SCHEMA,
    "news_payloads": _PAYLOAD_SCHEMA,
    "article_index": StructType(
        _fields(LongType(), "article_id")
        + NEWS_SCHEMA.fields
        + _fields(StringType(), "lang")
        + _fields(LongType(), "popularity")
        + _fields(TimestampNTZType(), "indexed_at")
    ),
    "landed_files": StructType(
        _fields(LongType(), "file_id")
        + _fields(StringType(), "feed", "object_key")
        + _fields(TimestampNTZType(), "landed_at")
        + _fields(StringType(), "body")
    ),
}
