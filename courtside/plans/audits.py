"""Data quality audits: season stats validation, the impact of duplicates on career totals, and feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import join_group_summary
from courtside.operators.ranking import with_position
from courtside.operators.seasons import leader_order
from courtside.schemas import COUNTERS
from courtside.settings import CAREER_LIST_LENGTH
from courtside.sources.files import write_partitioned
from courtside.sources.inputs import repartition_small_scan
from courtside.sources.payloads import NEWS_SERVICE, SCOREBOARD_SERVICE, ServiceSpec

LATE_AFTER_DAYS = 2

# Each rule is named after the violation it detects. A comparison with a null operand is not a violation.
SEASON_QUALITY_RULES = {
    "no_id": "player_id IS NULL",
    "null_counter": " OR ".join(f"{counter} IS NULL" for counter in COUNTERS),
    "negative_counter": f"least({', '.join(COUNTERS)}) < 0",
    "no_games": "gp = 0",
    "made_over_attempted": "fgm > fga OR fg3m > fg3a OR ftm > fta",
    "rebound_sum": "reb != oreb::decimal(20) + dreb",
    "point_sum": "pts != fgm::decimal(20) + fgm + fg3m + ftm",
    "repeated_key": "repeated AND player_id IS NOT NULL",
}


def audit_seasons(seasons: DataFrame, output_dir: str) -> DataFrame:
    """Validate rows against :data:`SEASON_QUALITY_RULES` and return failure counts per season and rule.

    A single pass writes valid rows to ``<output_dir>/outcome=passed`` and invalid rows, with comma-separated
    ``faults``, to ``<output_dir>/outcome=quarantined``. The counts are computed from the written files.
    """
    key_columns = ["player_id", "season", "season_type"]
    duplicates_df = (
        seasons.groupBy(*key_columns)
        .count()
        .filter(F.col("count") > 1)
        .withColumn("repeated", F.lit(True))
    )
    violations_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)"
        for rule, predicate in SEASON_QUALITY_RULES.items()
    )
    audited_df = (
        join_group_summary(seasons, duplicates_df, key_columns, "left")
        .selectExpr(*seasons.columns, f"concat_ws(',', {violations_sql}) AS faults")
        .withColumn(
            "outcome", F.when(F.col("faults") == "", "passed").otherwise("quarantined")
        )
    )
    write_partitioned(audited_df, output_dir, "outcome")

    written_df = seasons.sparkSession.read.schema(audited_df.schema).parquet(output_dir)
    violates_rule = F.array_contains(F.split("faults", ","), F.col("rule_name"))
    return (
        written_df.groupBy("season", "faults")
        .count()
        .withColumn("rule_name", F.explode(F.lit(list(SEASON_QUALITY_RULES))))
        .groupBy("season", "rule_name")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.sum(F.when(violates_rule, F.col("count")).otherwise(0)).alias(
                "rows_failed"
            ),
        )
    )


def audit_career_inflation(
    history: DataFrame, k: int = CAREER_LIST_LENGTH
) -> DataFrame:
    """Compare career points and all-time position before and after deduplicating player seasons.

    Return players who have duplicate rows, and those whom duplicates move into or out of the top ``k``.
    """
    season_totals_df = (
        history.filter(F.isnotnull("player_id"))
        .groupBy("player_id", "season")
        .agg(
            F.count("*").alias("rows"),
            F.sum("pts").alias("loaded"),
            F.max_by("pts", "fetched_at").alias("latest"),
        )
    )
    careers_df = season_totals_df.groupBy("player_id").agg(
        F.sum(F.col("rows") - 1).alias("extra_rows"),
        F.zeroifnull(F.sum("loaded")).alias("loaded_pts"),
        F.zeroifnull(F.sum("latest")).alias("true_pts"),
    )
    for prefix in ("loaded", "true"):
        careers_df = with_position(
            careers_df, leader_order(f"{prefix}_pts"), f"{prefix}_position"
        )
    crosses_cutoff = (F.col("loaded_position") <= k) != (F.col("true_position") <= k)
    return careers_df.filter((F.col("extra_rows") > 0) | crosses_cutoff)


def feed_health(scoreboards: DataFrame, news: DataFrame) -> DataFrame:
    """Count fetches per feed and day that were unparseable, missing the entry list, empty, redelivered or late."""

    def summarize_responses(
        feed: str, service: ServiceSpec, payloads: DataFrame
    ) -> DataFrame:
        days_late = F.datediff(F.col("fetched_at").cast("date"), "run_date")
        return service.parse(repartition_small_scan(payloads)).select(
            F.lit(feed).alias("feed"),
            "run_date",
            "fetch_id",
            "readable",
            F.array_size("entries").alias("length"),
            (days_late >= LATE_AFTER_DAYS).alias("late"),
        )

    responses_df = summarize_responses("scores", SCOREBOARD_SERVICE, scoreboards).union(
        summarize_responses("news", NEWS_SERVICE, news)
    )
    fetches_df = responses_df.groupBy(*responses_df.columns).count()
    entry_count = F.col("length")
    return fetches_df.groupBy("feed", "run_date").agg(
        F.count("*").alias("fetches"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & entry_count.isNull()).alias("without_list"),
        F.count_if(entry_count == 0).alias("empty_list"),
        F.count_if(entry_count > 0).alias("with_entries"),
        F.zeroifnull(F.sum(entry_count)).alias("entries"),
        F.count_if("late").alias("late"),
    )
