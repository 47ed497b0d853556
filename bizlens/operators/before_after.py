"""Before/after comparison of a measure around a change point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.rounding import pct_change


def window_totals(
    df: DataFrame,
    period_col: str,
    value_col: str,
    before: tuple[int, int],
    after: tuple[int, int],
    by: Sequence[str] = (),
    every_group: bool = False,
) -> DataFrame:
    """Sums of ``value_col`` over two closed period ranges, per ``by`` group.

    One partially aggregated pass computes both sums; a side with no rows is
    NULL. By default only rows inside either range are read (the filter
    reaches the scan) and groups appear when they have a row in either range;
    ``every_group`` keeps every group present in ``df``.
    """
    p = F.col(period_col)
    in_before = p.between(*before)
    in_after = p.between(*after)
    rows = df if every_group else df.where(in_before | in_after)
    sums = [
        F.sum(F.when(in_before, F.col(value_col))).cast("bigint").alias("before_total"),
        F.sum(F.when(in_after, F.col(value_col))).cast("bigint").alias("after_total"),
    ]
    return rows.groupBy(*by).agg(*sums)


def before_after(
    df: DataFrame,
    period_col: str,
    value_col: str,
    before: tuple[int, int],
    after: tuple[int, int],
    by: Sequence[str] = (),
    every_group: bool = False,
) -> DataFrame:
    """``sales_diff = after - before`` and ``pct_change = round(100*after/before - 100, 2)``."""
    totals = window_totals(df, period_col, value_col, before, after, by, every_group)
    b, a = F.col("before_total"), F.col("after_total")
    return totals.select(
        *by,
        (a - b).cast("bigint").alias("sales_diff"),
        pct_change(b, a).alias("pct_change"),
    )
