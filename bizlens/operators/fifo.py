"""Matching what leaves a store with what came in, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fifo_lots(flows: DataFrame, key: str, day: str, into: str, out: str) -> DataFrame:
    """Split everything that left into lots that came in on one day and left on one day.

    ``flows`` has one row per ``key`` and ``day`` with the units that went ``into`` and ``out`` of
    the store. Running totals turn both sides into intervals of unit numbers, cut
    at each other's ends: the n-th unit out is the n-th unit in. Returns ``key``,
    ``in_day`` (null if that many never came), ``out_day`` and ``units``. A key's rows
    are at most two a day.
    """
    until_now = Window.partitionBy(key).orderBy(day)
    totals = flows.select(key, day, into, out, F.sum(into).over(until_now).alias("_in"), F.sum(out).over(until_now).alias("_out"))
    end = lambda side, total: F.when(F.col(side) > 0, F.struct(F.col(total).alias("end"), F.lit(side == into).alias("is_in")))
    ends = totals.select(key, day, F.explode(F.array_compact(F.array(end(into, "_in"), end(out, "_out")))).alias("_e"))
    # From the last unit down, the latest end seen on each side is the one that a unit belongs to.
    down = Window.partitionBy(key).orderBy(F.desc("_e.end"), "_e.is_in")
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    belongs = lambda is_in: F.last(F.when(F.col("_e.is_in") == is_in, F.col(day)), ignorenulls=True).over(seen)
    units = F.col("_e.end") - F.coalesce(F.lead("_e.end").over(down), F.lit(0))
    lots = ends.select(key, belongs(True).alias("in_day"), belongs(False).alias("out_day"), units.alias("units"))
    return lots.where("out_day IS NOT NULL AND units > 0")
