"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bizlens.functions import utc_date
from bizlens.plans import clickstream, ledger
from bizlens.sources import read_table


def test_monthly_visitors_within_five_percent(spark, sf001):
    approx = {r["month"]: r for r in clickstream.click_monthly_visitors_approx(spark, sf001).collect()}
    e = read_table(spark, sf001, "web_events")
    exact = e.groupBy(F.trunc(utc_date("event_time"), "month").alias("month")).agg(
        F.count_distinct("cookie_id").alias("cookies"), F.count_distinct("visit_id").alias("visits")
    )
    rows = exact.collect()
    assert set(approx) == {r["month"] for r in rows}
    for r in rows:
        for col in ["cookies", "visits"]:
            assert abs(approx[r["month"]][col] - r[col]) <= 0.05 * r[col], (r["month"], col)


def test_allocation_percentiles_within_one_percent_of_rank(spark, sf001):
    days = ledger._node_days(spark, sf001, ["region_id", "customer_id", "node_id"])
    values: dict[int, list[int]] = {}
    for r in days.collect():
        values.setdefault(r["region_id"], []).append(r["days"])
    got = {r["region_id"]: r for r in ledger.ledger_allocation_percentiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for region, vs in values.items():
        s = sorted(vs)
        n = len(s)
        for col, p in [("p50", 0.5), ("p80", 0.8), ("p95", 0.95)]:
            target = math.ceil(p * n)
            tol = math.ceil(0.01 * n)
            allowed = set(s[max(target - 1 - tol, 0): min(target + tol, n)])
            assert got[region][col] in allowed, (region, col)
