"""Parse responses from the scores and news services: JSON payloads that each contain a list of entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.json_text import parse_json_strict
from courtside.functions.once import with_column_once

RECORD_SEPARATOR = "\x1e"

# Sort columns that order entries for the same game or article from oldest to newest.
ENTRY_ORDER = ("fetched_at", "fetch_id", "entry_no")


@dataclass(frozen=True)
class ServiceSpec:
    """A service's response schema and the path to its array of entries."""

    schema: str
    list_path: str

    def parse(self, payloads_df: DataFrame) -> DataFrame:
        """Add a ``readable`` flag and an ``entries`` array, keeping the raw ``payload`` only if parsing fails."""
        response = F.col("_answer")
        return (
            with_column_once(
                payloads_df, "_answer", parse_json_strict(F.col("payload"), self.schema)
            )
            .withColumns(
                {
                    "payload": F.when(response.isNull(), F.col("payload")),
                    "readable": response.isNotNull(),
                    "entries": F.col(f"_answer.{self.list_path}"),
                }
            )
            .drop("_answer")
        )


_TEAM_SCHEMA = "struct<teamName: string, score: bigint>"
_LEADER_SCHEMA = (
    "struct<name: string, points: bigint, rebounds: bigint, assists: bigint>"
)
SCOREBOARD_SERVICE = ServiceSpec(
    f"""struct<scoreboard: struct<games: array<struct<
            gameId: string, gameStatus: int, homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA},
            gameLeaders: struct<homeLeaders: {_LEADER_SCHEMA}, awayLeaders: {_LEADER_SCHEMA}>>>>>""",
    "scoreboard.games",
)
# Parse content as a variant to distinguish an explicit JSON null from a missing field.
NEWS_SERVICE = ServiceSpec(
    """struct<articles: array<struct<
           source: struct<name: string>, author: string, title: string, description: string,
           url: string, publishedAt: string, content: variant>>>""",
    "articles",
)


def entries(responses_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per ``entry``, with its 1-based position as ``entry_no``."""
    exploded_df = responses_df.select(
        "*", F.posexplode("entries").alias("entry_no", "entry")
    )
    return exploded_df.withColumn("entry_no", F.col("entry_no") + 1).drop(
        "payload", "readable", "entries"
    )


def unreadable(responses_df: DataFrame) -> DataFrame:
    """Return the responses that failed to parse, with their raw payload and a ``reason``."""
    reason = F.when(F.col("payload") != "", "invalid_json").otherwise("no_payload")
    return (
        responses_df.filter(~F.col("readable"))
        .withColumn("reason", reason)
        .drop("readable", "entries")
    )


def _scan(spark: SparkSession, path: str, service: ServiceSpec) -> DataFrame:
    return entries(
        service.parse(spark.read.text(path, lineSep=RECORD_SEPARATOR).toDF("payload"))
    )


def scan_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    """Read games from saved scoreboard responses, stored one per file or delimited by ASCII record separators."""
    return _scan(spark, path, SCOREBOARD_SERVICE)


def scan_news_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read articles from saved news responses, stored one per file or delimited by ASCII record separators."""
    return _scan(spark, path, NEWS_SERVICE)
