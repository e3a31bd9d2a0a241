"""Game-level reports: result change history and record linkage of best players to the statistics feed."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.functions.text import null_if_token
from courtside.operators.games import FINAL_STATUS, is_decided, get_latest_games
from courtside.operators.joins import broadcast_if_small, join_group_summary
from courtside.operators.seasons import get_latest_season_stats
from courtside.operators.sequences import SEQUENCE_COLUMN, apply_lookback_window
from courtside.schemas import SIDES
from courtside.session import materialize

_GAME_STATE_COLUMNS = (
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "game_status",
)


def build_result_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game's state and classify how each change affected the result.

    The state consists of both teams, their scores and the status; reverting to an earlier state creates a new
    ``version``. ``change_kind`` is ``open`` if neither this version nor the previous one has a winner, and otherwise
    ``decided``, ``amended``, ``overturned`` or ``voided``. Games with many snapshots are split across tasks to
    avoid skew.
    """
    state = F.struct(*_GAME_STATE_COLUMNS)

    def mark_state_end(desc_window: WindowSpec) -> dict[str, Column]:
        is_last = ~F.lag(state).over(desc_window).eqNullSafe(state)
        return {
            "end": F.when(
                is_last,
                F.struct(F.lag("fetched_at").over(desc_window).alias("valid_to")),
            )
        }

    def build_lag_columns(asc_window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag("winner").over(asc_window),
            "first_serial": F.when(
                F.lag("valid_from").over(asc_window).isNull(), F.col(SEQUENCE_COLUMN)
            ),
        }

    deduplicated = (
        snapshots.filter(F.isnotnull("game_id"))
        .select("game_id", *_GAME_STATE_COLUMNS, "fetched_at")
        .distinct()
    )
    with_state_end = apply_lookback_window(
        deduplicated, "game_id", [F.desc("fetched_at")], mark_state_end, carry=["end"]
    )
    leading_team = F.when(
        F.col("home_score") > F.col("away_score"), F.col("home_team")
    ).otherwise(F.col("away_team"))
    states = with_state_end.groupBy(
        "game_id", "end.valid_to", *_GAME_STATE_COLUMNS
    ).agg(F.min("fetched_at").alias("valid_from"))
    states = states.withColumn("winner", F.when(is_decided(), leading_team))
    change_kind = (
        F.when(
            F.isnull("previous"),
            F.when(F.isnull("winner"), "open").otherwise("decided"),
        )
        .when(F.isnull("winner"), "voided")
        .when(F.col("winner") == F.col("previous"), "amended")
        .otherwise("overturned")
    )
    version = (F.col(SEQUENCE_COLUMN) - F.col("first_serial") + 1).cast("int")
    return apply_lookback_window(
        states, "game_id", ["valid_from"], build_lag_columns, carry=["first_serial"]
    ).select(
        "game_id",
        version.alias("version"),
        "valid_from",
        "valid_to",
        *_GAME_STATE_COLUMNS,
        "winner",
        change_kind.alias("change_kind"),
    )


def _normalized_player_name() -> Column:
    return F.nullif(F.lower(F.trim("player")), F.lit("")).alias("name")


def _best_players(snapshots: DataFrame) -> DataFrame:
    """Unpivot each final game into home and away rows with the ``team`` and its best ``player``."""
    side_cols = {side: (f"{side}_team", f"{side}_best_player_name") for side in SIDES}
    games = get_latest_games(
        snapshots, "game_status", "game_date", *side_cols["home"], *side_cols["away"]
    )
    sides = F.stack(
        F.lit(2), F.lit("home"), *side_cols["home"], F.lit("away"), *side_cols["away"]
    )
    return games.filter(F.col("game_status") == FINAL_STATUS).select(
        "game_id",
        season_of(F.col("game_date")).alias("season"),
        sides.alias("side", "team", "player"),
    )


def _infer_team_codes(sides: DataFrame) -> DataFrame:
    """Return each ``team`` with its row ``count`` and its most frequent non-null ``only_code`` as ``team_code``."""
    code_counts = sides.groupBy(
        "team", F.when(F.isnotnull("team"), F.col("only_code")).alias("code")
    ).count()
    sort_key = F.when(F.isnotnull("code"), F.struct(-F.col("count"), "code"))
    return code_counts.groupBy("team").agg(
        F.min(sort_key)["code"].alias("team_code"), F.sum("count").alias("count")
    )


def link_best_players(snapshots: DataFrame, seasons: DataFrame) -> DataFrame:
    """Resolve the team code and best player's id for each side of a final game. The feeds share no join key.

    ``candidates`` counts that season's players with the same name, ignoring case and surrounding spaces. A team's
    code is the most frequent one among its single-candidate matches, with ties broken by the lowest code. An
    ambiguous name is resolved if exactly one candidate has the team's code. Players with the same name are
    aggregated before the join to avoid fan-out.
    """
    season_stats = get_latest_season_stats(seasons, "player", "team").select(
        "season",
        _normalized_player_name(),
        "player_id",
        null_if_token(F.col("team")).alias("team_code"),
    )
    by_code = materialize(
        season_stats.filter(F.isnotnull("name"))
        .groupBy("season", "name", "team_code")
        .agg(F.count("*").alias("count"), F.min("player_id").alias("player_id"))
    )
    is_unique = F.sum("count") == 1
    by_name = by_code.groupBy("season", "name").agg(
        F.sum("count").alias("candidates"),
        F.when(is_unique, F.min("player_id")).alias("only_id"),
        F.when(is_unique, F.min("team_code")).alias("only_code"),
    )
    best_players = _best_players(snapshots).select("*", _normalized_player_name())
    sides = materialize(
        best_players.join(broadcast_if_small(by_name), ["season", "name"], "left")
    )

    unique_in_team = broadcast_if_small(
        by_code.filter(F.col("count") == 1).drop("count")
    )
    linked = join_group_summary(sides, _infer_team_codes(sides), ["team"]).join(
        unique_in_team, ["season", "name", "team_code"], "left"
    )
    return linked.select(
        *("game_id", "side", "season", "team", "player"),
        F.zeroifnull("candidates").alias("candidates"),
        "team_code",
        F.coalesce("only_id", "player_id").alias("player_id"),
    )
