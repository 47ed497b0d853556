"""Sessions cut by inactivity, maintained from the event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import utc_hour_start
from bizlens.operators import deal_rows
from bizlens.sources import replace_table
from bizlens.sources.catalogs import PURCHASE
from bizlens.streaming.batches import state_path
from bizlens.streaming.visits import stored_events


def _joined(rows: DataFrame, keys: list[str], pause: Column) -> DataFrame:
    """Joins rows of the same ``keys`` that follow each other without a pause; each has a start, an end and counts."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    new = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order)) >= pause
    numbered = rows.withColumn("new", F.coalesce(new, F.lit(False)).cast("int")).withColumn("number", F.sum("new").over(order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
    ).drop("number")


def cut_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Runs of a cookie's events, each less than ``pause_minutes`` after the one before; identical events count once.

    Events are joined within each hour first, so that a cookie with a large share of all
    events is the work of many tasks; what is left of an hour is a few pieces. Removing copies
    and joining an hour's events share one partitioning, so events cross the network once.
    """
    pause = F.lit(pause_minutes * 60_000_000)
    distinct = deal_rows(events.withColumn("hour", utc_hour_start("event_time")), "cookie_id", "hour").distinct()
    moments = distinct.select("cookie_id", "hour", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), F.lit(1).alias("events"), F.when(F.col("event_type") == PURCHASE, 1).otherwise(0).alias("purchases"))
    return _joined(_joined(moments, ["cookie_id", "hour"], pause).drop("hour"), ["cookie_id"], pause)


def click_inactivity_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the session stream over everything available, then write and return all sessions, open ones included.

    A late event lands where it belongs and may join two sessions into one; re-sent events count once.
    """
    path = state_path(spark, "click_inactivity_sessions_stream", data_dir, out_dir)
    return replace_table(cut_sessions(stored_events(spark, data_dir, path, files_per_batch)), f"{path}/sessions")
