"""Exact and approximate percentiles per group."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ps: dict[str, float]
) -> DataFrame:
    """Continuous percentiles (linear interpolation at ``p * (n - 1)``), exactly.

    Works on the value frequency table instead of the raw values: a
    partially aggregated count per (group, value), then a running count over
    the distinct values of each group. Memory per task grows with the number
    of distinct values in a group, not with its rows, so a group holding a
    third of the table is no harder than a small one. ``ps`` maps output
    column names to fractions; results are ``decimal(38, 18)``.
    """
    g = list(group_cols)
    v = F.col(value_col)
    freq = df.where(v.isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*g).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*g)
    freq = freq.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(whole)
    )
    aggs = []
    for name, p in ps.items():
        pos = F.lit(Decimal(str(p))).cast("decimal(38,18)") * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, v)).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > hi, v)).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    per_group = freq.groupBy(*g).agg(*aggs)
    outs = []
    for name in ps:
        lo_v = F.col(f"_{name}_lo").cast("decimal(38,18)")
        hi_v = F.col(f"_{name}_hi").cast("decimal(38,18)")
        outs.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).cast("decimal(38,18)").alias(name))
    return per_group.select(*g, *outs)


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ps: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles from a mergeable quantile sketch (rank error about n / accuracy).

    Each result is one of the group's values. The sketch is built map-side
    and merged, so memory is bounded by ``accuracy`` per group.
    """
    names = list(ps)
    sketch = F.percentile_approx(value_col, [ps[n] for n in names], accuracy)
    agg = df.groupBy(*group_cols).agg(sketch.alias("_q"))
    return agg.select(*group_cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
