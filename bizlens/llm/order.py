"""Numbering rows in order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import saved


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``position``, each row's number from zero within its ``group`` by ``order`` (nulls first).

    Rows are dealt out in ranges, so a group with most of the rows is the work of
    many tasks; only the ranges' row counts are summed up. The result is saved.
    ``group`` must not be null; ``df`` has no column ``range`` or ``row``.
    """
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = saved(ranges.withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    starts = starts.select(group, "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, [group, "range"]).withColumn("position", F.col("row") + F.col("shift")).drop("range", "row", "shift")
