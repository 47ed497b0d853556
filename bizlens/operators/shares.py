"""Shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.rounding import round_ratio


def pivot_share(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    values: dict[str, str],
    measure: str,
    scale: int = 2,
) -> DataFrame:
    """Per group, each pivot value's share (in percent) of the group total.

    ``values`` maps a pivot value to its output column. One partially
    aggregated pass computes the total and a conditional sum per value; a
    value absent from a group gives NULL.
    """
    sums = [F.sum(F.col(measure)).alias("_total")]
    for value, name in values.items():
        sums.append(F.sum(F.when(F.col(pivot_col) == F.lit(value), F.col(measure))).alias(f"_{name}"))
    agg = df.groupBy(*group_cols).agg(*sums)
    return agg.select(
        *group_cols,
        *[round_ratio(F.col(f"_{name}"), F.col("_total"), scale, factor=100).alias(name)
          for name in values.values()],
    )
