"""Per-visit campaign summary maintained from the event stream.

Each micro-batch keeps its events as they came. The summary is built from the
distinct events of all batches, so a copy counts once and a late event counts in
full, however late either arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.plans.clickstream import summarise_visits
from bizlens.sources import read_stream, read_table, replace_table
from bizlens.streaming.batches import read_batches, run_stream, state_path

EVENTS = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp"


def stored_events(spark: SparkSession, data_dir: str, path: str, files_per_batch: int | None) -> DataFrame:
    """Run the stream of events over all files present and return the events of every batch so far, re-sent copies included."""
    run_stream(read_stream(spark, data_dir, "web_events", files_per_batch), path, lambda rows: rows)
    return read_batches(spark, path, EVENTS).drop("batch")


def click_visit_summary_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the visit-summary stream over everything available, then write and return the summary.

    The finished table equals ``click_visit_summary_fixed`` on the same events. The stream
    stops once all current files are processed; running it again picks up only files that
    arrived since.
    """
    path = state_path(spark, "click_visit_summary_stream", data_dir, out_dir)
    events = stored_events(spark, data_dir, path, files_per_batch)
    visits = summarise_visits(events, read_table(spark, data_dir, "page_hierarchy"), read_table(spark, data_dir, "web_users"))
    return replace_table(visits, f"{path}/visits")
