"""League defaults: season range, leaderboard sizes and news search parameters."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"

# "All time" covers the seasons that start in this year range. It excludes the current season.
FIRST_YEAR = 1984
LAST_YEAR = 2022
CURRENT_SEASON = "2023-24"

CAREER_LIST_LENGTH = 500
SEASON_LIST_LENGTH = 100

NEWS_KEYWORD = "hoops"
NEWS_LANGUAGE = "en"
NEWS_PAGE_SIZE = 100
# Default date for news searches. No job reads the system clock.
NEWS_DAY = date(2024, 6, 21)


class PipelineVariant(StrEnum):
    """When career totals and ratios are computed: after loading (ELT) or before landing (ETL)."""

    ELT = "elt"
    ETL = "etl"


@dataclass(frozen=True)
class LeaderboardScope:
    """Season filters and row limits for the career and season leaderboards."""

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    season: str = CURRENT_SEASON
    season_type: str = REGULAR_SEASON
    career_list_length: int = CAREER_LIST_LENGTH
    season_list_length: int = SEASON_LIST_LENGTH


DEFAULT_SCOPE = LeaderboardScope()
