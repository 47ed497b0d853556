"""Interval (range) joins without a nested-loop scan of the fact side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import utc_date


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    lo: str,
    hi: str,
    how: str = "left",
) -> DataFrame:
    """Join each point to every interval whose closed range [lo, hi] contains it.

    Intervals are expanded to the UTC days they touch and joined on the day
    as an equality key, with the exact range test as a residual. That turns a
    nested-loop range join into a hash join whose build side grows with the
    total interval length in days, not with the number of points. Overlapping
    intervals give one output row each; ``how='left'`` keeps unmatched points
    with NULL interval columns.
    """
    day = "_interval_day"
    expanded = intervals.withColumn(
        day, F.explode(F.sequence(utc_date(F.col(lo)), utc_date(F.col(hi))))
    )
    p = points.withColumn(day, utc_date(F.col(at)))
    cond = (p[day] == expanded[day]) & (p[at] >= expanded[lo]) & (p[at] <= expanded[hi])
    out = p.join(expanded, cond, how)
    return out.drop(p[day]).drop(expanded[day])
