"""Top-k and keep-the-extremes operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as a partial top-k in every partition followed by a final top-k
    over at most ``k`` rows per partition, so no full sort and no shuffle of
    the input. Callers add a tie-breaking key when the order is not total.
    """
    return df.orderBy(*order).limit(k)


def keep_extremes(
    df: DataFrame, group_cols: Sequence[str], value_col: str, largest: bool = True
) -> DataFrame:
    """Rows whose ``value_col`` equals the largest (or smallest) in their group.

    All ties are kept, like ``dense_rank() = 1``. The extremes are found with
    a partially aggregated ``groupBy`` and joined back on (group, value), so a
    hot group never has to be gathered into one task or sorted.
    """
    agg = F.max if largest else F.min
    best = df.groupBy(*group_cols).agg(agg(value_col).alias(value_col))
    return df.join(best, [*group_cols, value_col], "left_semi")


def dense_rank_in_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, name: str = "ranking"
) -> DataFrame:
    """Dense rank of each distinct ``order_col`` value within its group.

    Returns one row per distinct (group, value) with its rank. Ranking the
    distinct values keeps the window to one row per value instead of one per
    fact row; callers join the rank back to the facts.
    """
    values = df.select(*group_cols, order_col).distinct()
    w = Window.partitionBy(*group_cols).orderBy(order_col)
    return values.withColumn(name, F.dense_rank().over(w).cast("bigint"))
