"""Events per hour and type, maintained from the event stream.

Every event counts (re-sent copies included). Each micro-batch keeps its counts
per hour, type and visit, from which events and distinct visits of an hour
follow exactly; late events land in their own hour like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import utc_hour_start
from bizlens.sources import read_stream, replace_table
from bizlens.streaming.batches import read_batches, run_stream, state_path

COUNTS = "hour_start timestamp, event_type int, visit_id string, events bigint"


def visit_counts(events: DataFrame) -> DataFrame:
    """Events per hour, type and visit."""
    hour = utc_hour_start("event_time").alias("hour_start")
    return events.groupBy(hour, "event_type", "visit_id").agg(F.count(F.lit(1)).alias("events"))


def click_hourly_activity_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the hourly-activity stream over everything available, then write and return the hourly counts."""
    path = state_path(spark, "click_hourly_activity_stream", data_dir, out_dir)
    run_stream(read_stream(spark, data_dir, "web_events", files_per_batch), path, visit_counts)
    visits = read_batches(spark, path, COUNTS).groupBy("hour_start", "event_type", "visit_id").agg(F.sum("events").alias("events"))
    hours = visits.groupBy("hour_start", "event_type").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("visits"))
    return replace_table(hours, f"{path}/hours")
