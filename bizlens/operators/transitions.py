"""State logs: a state holds from its row's time until the entity's next row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spells(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Add ``next_<state>`` and ``next_<time>`` from each entity's next row.

    Rows are ordered by (time, state), so two changes on one day have a fixed
    order. The last row of an entity gets NULLs. The window is partitioned by
    entity; once identical rows are removed an entity has at most one row per
    (day, state), so its history is bounded by the calendar, not by the size
    of the table, and even the busiest entity is a small sort.
    """
    w = Window.partitionBy(key).orderBy(time, state)
    return df.withColumn(f"next_{state}", F.lead(state).over(w)).withColumn(
        f"next_{time}", F.lead(time).over(w)
    )


def latest_state(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """One row per entity with the state of its latest row (ties: highest state).

    A partially aggregated ``max_by`` over a (time, state) struct, so no
    window and no sort.
    """
    latest = F.max(F.struct(F.col(time), F.col(state)))
    return df.groupBy(key).agg(latest.alias("_l")).select(key, F.col(f"_l.{state}").alias(state))
