"""As-of joins: match each anchor to facts on the nearest earlier or later time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_rows(
    anchors: DataFrame,
    facts: DataFrame,
    key: str,
    anchor_time: str,
    fact_time: str,
    direction: str = "forward",
    strict: bool = True,
) -> DataFrame:
    """All fact rows that sit on the nearest fact time after (or before) the anchor.

    ``anchors`` holds at most one time per key (deduplicated here); the
    result keeps every fact row on the matched time, ties included. Plan:

    1. reduce the facts to distinct (key, time) pairs with map-side combining;
    2. join those to the anchors by key and keep the nearest time per key, so
       the per-key step sees one row per distinct time, however many facts a
       hot key has;
    3. semi-join the facts on (key, time), which spreads a hot key's rows over
       its many times.
    """
    a = anchors.select(key, anchor_time).distinct()
    times = facts.select(key, fact_time).distinct()
    if direction == "forward":
        cond = F.col(fact_time) > F.col(anchor_time) if strict else F.col(fact_time) >= F.col(anchor_time)
        pick = F.min
    elif direction == "backward":
        cond = F.col(fact_time) < F.col(anchor_time) if strict else F.col(fact_time) <= F.col(anchor_time)
        pick = F.max
    else:
        raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")
    nearest = times.join(a, key).where(cond).groupBy(key).agg(pick(fact_time).alias(fact_time))
    return facts.join(nearest, [key, fact_time], "left_semi")
