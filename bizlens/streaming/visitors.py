"""Distinct visitors over rolling days, from small summaries of each day that are stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import utc_date
from bizlens.sources import read_stream
from bizlens.streaming.batches import read_batches, run_stream, state_path

#: Sketches of 2^14 registers err by less than 1% in most cases and take 16 KB a day.
REGISTERS_LOG2 = 14


def day_sketches(events: DataFrame) -> DataFrame:
    """A sketch of the cookies seen on each day."""
    return events.groupBy(utc_date("event_time").alias("day")).agg(F.hll_sketch_agg("cookie_id", REGISTERS_LOG2).alias("cookies"))


def click_rolling_visitors_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 28, files_per_batch: int | None = None
) -> DataFrame:
    """Approximate distinct visitors on each day and the ``days`` - 1 before it, for every day from the first to the last.

    New events are read once and kept as one sketch a day; earlier events are
    never read again. Late events add a sketch to their day.
    """
    path = state_path(spark, "click_rolling_visitors_approx", data_dir, out_dir)
    run_stream(read_stream(spark, data_dir, "web_events", files_per_batch).select("event_time", "cookie_id"), path, day_sketches)
    sketches = read_batches(spark, path, "day date, cookies binary").groupBy("day").agg(F.hll_union_agg("cookies").alias("cookies"))
    counted = F.explode(F.sequence("day", F.date_add("day", days - 1), F.expr("interval 1 day")))
    rolling = sketches.select(counted.alias("day"), "cookies").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("cookies")).alias("visitors"))
    calendar = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))
    return calendar.join(rolling, "day", "left").select("day", F.coalesce("visitors", F.lit(0)).cast("double").alias("visitors"))
