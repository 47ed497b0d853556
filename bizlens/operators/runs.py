"""Runs of consecutive rows sharing a value (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame, key: str, order_col: str, value_col: str, start: str, end: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge each entity's consecutive rows with an equal ``value_col`` into runs.

    Rows are ordered by ``order_col`` within ``key``; a run ends when the value
    changes, so returning to an earlier value starts a new run. Output: key,
    value, run start (first ``start``), run end (last ``end``) and the number
    of rows merged, plus the smallest value of each ``carry`` column.

    The window is partitioned by entity. It suits validity intervals, where an
    entity has at most one row per day, so the per-task sort is bounded by the
    calendar however the rows are distributed over entities.
    """
    w = Window.partitionBy(key).orderBy(order_col, end)
    changed = F.when(F.lag(value_col).over(w).eqNullSafe(F.col(value_col)), 0).otherwise(1)
    labelled = df.withColumn("_new", changed).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return labelled.groupBy(key, "_run", value_col).agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count(F.lit(1)).alias("rows"),
        *[F.min(c).alias(c) for c in carry],
    ).drop("_run")
