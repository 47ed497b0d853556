"""Streams and batch merges end equal to their batch reports, across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlens.plans import ledger
from bizlens.plans.clickstream import summarise_visits
from bizlens.sources import read_table
from bizlens.streaming import (
    click_hourly_activity_stream,
    click_inactivity_sessions_stream,
    click_rolling_visitors_approx,
    click_visit_summary_stream,
    ledger_balance_upsert,
)
from bizlens.streaming.batches import read_batches, write_batch
from bizlens.streaming.balances import balances, day_batches, merge_balance_batch
from tests.compare import diff


def _event_parts(src_dir: str, parts: int) -> list[pa.Table]:
    """The events in arrival order, cut into ``parts`` consecutive files' worth of rows.

    Two rows are added to test late and repeated delivery (made up for the
    test): a copy of the first event re-sent in the last part, and an event of
    the first visit dated exactly 72 hours before the newest event, arriving last.
    """
    events = pq.read_table(f"{src_dir}/web_events.parquet")
    n = events.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [events.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    first = events.slice(0, 1)
    late = first.to_pylist()[0]
    newest = max(chunks[-2].column("event_time").to_pylist())
    late.update(sequence_number=999, event_type=2, page_id=3, event_time=newest - dt.timedelta(hours=72))
    late_row = pa.Table.from_pylist([late], schema=events.schema)
    chunks[-1] = pa.concat_tables([chunks[-1], first, late_row])
    return chunks


def _stage(src_dir: str, chunks: list[pa.Table], upto: int, dest: str | None = None) -> str:
    """A data folder whose events are a folder of files written oldest first."""
    dest = dest or tempfile.mkdtemp(prefix="bizlens-stream-")
    for name in ["web_users", "page_hierarchy"]:
        if not os.path.exists(f"{dest}/{name}.parquet"):
            pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{dest}/{name}.parquet")
    folder = f"{dest}/web_events.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        path = f"{folder}/part-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(chunks[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_visit_stream_equals_batch_summary_across_restart(spark, sf0001, scratch):
    chunks = _event_parts(sf0001, 4)
    data = _stage(sf0001, chunks, 2)
    out = f"{scratch}/visit-stream"
    click_visit_summary_stream(spark, data, out_dir=out, files_per_batch=1)
    _stage(sf0001, chunks, 4, data)  # two more files arrive after a stop
    got = click_visit_summary_stream(spark, data, out_dir=out, files_per_batch=1)
    events = spark.read.parquet(f"{data}/web_events.parquet")
    want = summarise_visits(events, read_table(spark, data, "page_hierarchy"), read_table(spark, data, "web_users"))
    assert got.count() == got.select("user_id", "visit_id").distinct().count()
    msg = diff(_rows(got, want.columns), _rows(want, want.columns))
    assert not msg, msg


def test_visit_stream_rerun_adds_nothing(spark, sf0001, scratch):
    out = f"{scratch}/visit-stream-rerun"
    first = _rows(click_visit_summary_stream(spark, sf0001, out_dir=out), ["user_id", "visit_id", "page_views"])
    again = _rows(click_visit_summary_stream(spark, sf0001, out_dir=out), ["user_id", "visit_id", "page_views"])
    assert sorted(first) == sorted(again)


def test_hourly_stream_counts_every_event(spark, sf0001, scratch):
    chunks = _event_parts(sf0001, 3)
    data = _stage(sf0001, chunks, 3)
    got = click_hourly_activity_stream(spark, data, out_dir=f"{scratch}/hourly", files_per_batch=1)
    events = spark.read.parquet(f"{data}/web_events.parquet")
    hour = F.timestamp_micros(F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(3_600_000_000)))
    want = events.groupBy(hour.alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visit_id").alias("visits")
    )
    msg = diff(_rows(got, want.columns), _rows(want, want.columns))
    assert not msg, msg


BALANCE = ["customer_id", "month", "closing_balance"]


def test_balances_follow_new_days_and_repeated_batches(spark, sf0001, scratch):
    txns = read_table(spark, sf0001, "account_txns")
    path, seen = f"{scratch}/nets", []
    for first, last in day_batches(txns, 170):
        batch = txns.where(F.col("txn_date").between(F.lit(first), F.lit(last)))
        merge_balance_batch(batch, path, first)
        seen.append((batch, path, first))
        merge_balance_batch(*seen[0])  # any earlier batch may come again
        merge_balance_batch(batch, path, first)
    want = ledger.ledger_closing_balance_fixed(spark, sf0001)
    assert not diff(_rows(balances(spark, path), BALANCE), _rows(want, BALANCE))


def test_balance_run_adds_days_that_arrive_between_runs(spark, sf0001, scratch):
    data = tempfile.mkdtemp(prefix="bizlens-ledger-")
    rows = [(1, dt.date(2021, 12, 1), "deposit", 100), (2, dt.date(2021, 11, 3), "deposit", 7)]
    schema = "customer_id bigint, txn_date date, txn_type string, txn_amount int"
    get = lambda: sorted(_rows(ledger_balance_upsert(spark, data, out_dir=f"{scratch}/ledger"), BALANCE))
    spark.createDataFrame(rows, schema).write.parquet(f"{data}/account_txns.parquet")
    nov, dec = dt.date(2021, 11, 1), dt.date(2021, 12, 1)
    assert get() == [(1, dec, 100), (2, nov, 7), (2, dec, 7)]
    spark.createDataFrame([(1, dt.date(2021, 12, 10), "deposit", 40)], schema).write.mode("append").parquet(f"{data}/account_txns.parquet")
    assert get() == get() == [(1, dec, 140), (2, nov, 7), (2, dec, 7)]


def test_a_broken_off_run_resumes_at_its_last_batch(spark, sf0001, scratch):
    want = _rows(ledger.ledger_closing_balance_fixed(spark, sf0001), BALANCE)
    out = f"{scratch}/broken-off"
    ledger_balance_upsert(spark, sf0001, out_dir=out, days_per_batch=200)
    (state,) = glob.glob(f"{out}/ledger_balance_upsert/*/batches")
    parts = sorted(os.listdir(state))[-1]
    for part in glob.glob(f"{state}/{parts}/part-*"):
        os.truncate(part, 0)  # the last batch was being written when the run broke off
    assert not diff(_rows(ledger_balance_upsert(spark, sf0001, out_dir=out, days_per_batch=200), BALANCE), want)


def test_a_batch_replaces_its_earlier_attempt(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "n int")
    path = f"{scratch}/batches-of-numbers"
    assert read_batches(spark, path, "n int").count() == 0
    for batch in ([1, 2], [5], [1, 2]):
        write_batch(rows(*((n,) for n in batch)), path, batch[0])
    assert sorted(_rows(read_batches(spark, path, "n int"), ["n", "batch"])) == [(1, "1"), (2, "1"), (5, "5")]


SESSION = ["cookie_id", "session_start", "session_end", "events", "purchases"]


def test_sessions_follow_late_and_repeated_events(spark, scratch):
    at = lambda h, m, s=0: dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)
    event = lambda cookie, time, kind=1: ("v", cookie, 1, kind, 1, time)
    first = [event("a", at(9, 50)), event("a", at(10, 40)), event("a", at(11, 10)), event("a", at(11, 10)), event("b", at(23, 59), 3)]
    late = [event("a", at(10, 15), 3), event("a", at(9, 50)), event("b", at(0, 0))]  # joins two sessions; one is re-sent
    data, schema = tempfile.mkdtemp(prefix="bizlens-sessions-"), "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp"
    run = lambda: sorted(
        (r["cookie_id"], r["start"], r["events"], r["purchases"])
        for r in click_inactivity_sessions_stream(spark, data, out_dir=f"{scratch}/sessions").withColumn("start", F.date_format("session_start", "HH:mm")).collect()
    )
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{data}/web_events.parquet")
    assert run() == [("a", "09:50", 1, 0), ("a", "10:40", 1, 0), ("a", "11:10", 1, 0), ("b", "23:59", 1, 1)]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(f"{data}/web_events.parquet")
    assert run() == run() == [("a", "09:50", 3, 1), ("a", "11:10", 1, 0), ("b", "00:00", 1, 0), ("b", "23:59", 1, 1)]


def test_rolling_visitors_are_close_and_read_new_files_only(spark, sf001, scratch):
    chunks = _event_parts(sf001, 3)
    data = _stage(sf001, chunks, 1)
    get = lambda: {r["day"]: r["visitors"] for r in click_rolling_visitors_approx(spark, data, out_dir=f"{scratch}/rolling").collect()}
    get()
    state = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/rolling/*/*/batches/*/part-*")}
    before = state()
    _stage(sf001, chunks, 3, data)
    found = get()
    assert before.items() < state().items()
    events = spark.read.parquet(f"{data}/web_events.parquet").select("cookie_id", F.to_date("event_time").alias("seen")).distinct()
    days = spark.createDataFrame([(d,) for d in found], "day date")
    exact = days.join(events, F.col("seen").between(F.date_sub("day", 27), F.col("day"))).groupBy("day").agg(F.count_distinct("cookie_id").alias("n"))
    counts = {r["day"]: r["n"] for r in exact.collect()}
    assert len(found) == (max(found) - min(found)).days + 1
    assert all(abs(found[d] - counts.get(d, 0)) <= 0.05 * counts.get(d, 0) for d in found)


def test_visit_stream_starts_over_when_its_table_is_gone(spark, sf0001, scratch):
    import shutil

    out = f"{scratch}/visit-stream-gone"
    first = click_visit_summary_stream(spark, sf0001, out_dir=out).count()
    shutil.rmtree(out)  # the test removes the output folder it created above
    again = click_visit_summary_stream(spark, sf0001, out_dir=out).count()
    assert first == again > 0


@pytest.mark.parametrize("stream", [click_hourly_activity_stream, click_inactivity_sessions_stream, click_visit_summary_stream])
def test_a_backlog_of_small_files_is_one_batch(spark, sf0001, scratch, stream):
    data = _stage(sf0001, _event_parts(sf0001, 6), 6)
    together = stream(spark, data, out_dir=f"{scratch}/backlog")
    assert len(glob.glob(f"{scratch}/backlog/{stream.__name__}/*/batches/batch=*")) == 1
    in_turn = stream(spark, data, out_dir=f"{scratch}/in-turn", files_per_batch=2)
    assert len(glob.glob(f"{scratch}/in-turn/{stream.__name__}/*/batches/batch=*")) == 3
    assert not diff(_rows(together, together.columns), _rows(in_turn, together.columns))
