"""Tests for iterative reports on cases missing from the sample data: long chains, hubs and long histories."""

from datetime import date
from random import Random

import pytest

from courtside.analytics import queries
from tests import brute_force
from tests.rows import append_input_file, line, snapshot


def test_teammate_separation_handles_long_chain_and_large_roster(spark, tmp_path):
    seasons = ["1990-91", "2010-11"]
    chain = [
        line(player, seasons[link % 2], team=f"T{link}")
        for link in range(14)
        for player in (link, link + 1)
    ]
    roster = [line(player, "2000-01", team="BIG") for player in range(14, 3000)]
    null_team = [
        line(0, "1980-81", team="NULL", pts=9),
        line(-1, "1980-81", team="NULL"),
    ]
    append_input_file(tmp_path, "player_seasons", chain + roster + null_team)
    result_df = queries.teammate_separation(spark, str(tmp_path))
    brute_force.teammate_separation(result_df, str(tmp_path))
    assert result_df.groupBy().max("separation").first()[0] == 15


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_strength_ratings_converge_on_graph_with_hub_and_chain(
    spark, tmp_path, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    rng = Random(5)
    chain = [
        (f"L{link}", f"L{link + 1}", (120, 100))
        for link in range(6)
        for _ in range(300)
    ]
    hub = [
        ("L0", f"S{rng.randrange(150)}", (rng.randrange(80, 140), 100))
        for _ in range(900)
    ]
    append_input_file(
        tmp_path,
        "game_snapshots",
        [snapshot(str(n), *game) for n, game in enumerate(chain + hub)],
    )
    brute_force.team_strength_ratings(
        queries.team_strength_ratings(spark, str(tmp_path)), str(tmp_path)
    )


def test_elo_ratings_carry_forward_across_months_for_inactive_teams(spark, tmp_path):
    rng = Random(5)
    days = [
        date(2020 + month // 12, 1 + month % 12, 28)
        for month in range(30)
        for _ in range(2)
    ]
    games = [
        snapshot(str(n), *rng.sample("ABCDEFG", 2), game_date=day)
        for n, day in enumerate(days)
    ]
    append_input_file(tmp_path, "game_snapshots", games)
    brute_force.team_elo_ratings(
        queries.team_elo_ratings(spark, str(tmp_path)), str(tmp_path)
    )
