"""Per-game rates and shooting ratios as unrounded doubles. A null operand or zero divisor yields null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.schemas import PER_GAME_RATES, SHOOTING_RATIOS

# Maps the box-score headers for shooting ratios to column names.
RATIO_HEADINGS = {"FG%": "fg_percent", "3P%": "fg3_percent", "FT%": "ft_percent"}


def _with_ratios(
    df: DataFrame, ratio_operands: Mapping[str, tuple[str, str]]
) -> DataFrame:
    return df.withColumns(
        {name: F.try_divide(*operands) for name, operands in ratio_operands.items()}
    )


def per_game_rates(df: DataFrame) -> DataFrame:
    """Add points, assists, rebounds, blocks and steals per game."""
    return _with_ratios(df, PER_GAME_RATES)


def shooting_ratios(df: DataFrame) -> DataFrame:
    """Add field goal, three-point and free throw ratios (made / attempted) as fractions."""
    return _with_ratios(df, SHOOTING_RATIOS)


def recompute_ratios(df: DataFrame) -> DataFrame:
    """Derive all eight ratios from the counting stats, overwriting any existing ratio columns."""
    return shooting_ratios(per_game_rates(df))


def rename_ratio_columns(df: DataFrame) -> DataFrame:
    """Rename box-score headers such as ``3P%`` to valid table column names."""
    return df.withColumnsRenamed(RATIO_HEADINGS)
