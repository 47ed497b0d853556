"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from bizlens.functions import minute_field, parse_day_month_year, pct_change, round_ratio, truncating_div
from bizlens.operators import (
    asof_rows,
    consecutive_runs,
    deal_rows,
    exact_percentiles,
    interval_join,
    keep_extremes,
    month_end_balances,
)
from bizlens.operators.pairs import pair_gap_histogram, pair_gap_totals

D = dt.date


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1, 8, 2), (5, 2, 0), (-5, 2, 0), (7, 0, 1), (None, 3, 1), (10**17 + 5, 10, 0), (2, 3, 6)]
    df = spark.createDataFrame(cases, "n long, d long, s int")
    got = [
        r[0] for r in df.select(
            F.when(F.col("s") == 0, round_ratio("n", "d", 0).cast("string"))
            .when(F.col("s") == 1, round_ratio("n", "d", 1).cast("string"))
            .when(F.col("s") == 2, round_ratio("n", "d", 2).cast("string"))
            .otherwise(round_ratio("n", "d", 6).cast("string"))
        ).collect()
    ]
    assert got == ["0.13", "3", "-3", None, None, str(10**16 + 1), "0.666667"]


def test_pct_change_and_truncating_div(spark):
    df = spark.createDataFrame([(200, 250), (3, 2), (0, 5), (None, 5)], "b long, a long")
    got = [tuple(r) for r in df.select(pct_change("b", "a").cast("string"), truncating_div("a", "b")).collect()]
    assert got == [("25.00", 1), ("-33.33", 0), (None, None), (None, None)]


def test_day_first_dates_and_minute_field(spark):
    df = spark.createDataFrame([("3/8/20",), ("31/12/19",), ("31/2/20",), ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_day_month_year("s")).collect()]
    assert got == [D(2020, 8, 3), D(2019, 12, 31), None, None]
    secs = spark.createDataFrame([(4500,), (3599,), (-4500,)], "s long")
    assert [r[0] for r in secs.select(minute_field("s")).collect()] == [15, 59, -15]


def _random_sales(rng: random.Random, n: int):
    out = []
    for _ in range(n):
        cust = "hot" if rng.random() < 0.3 else f"c{rng.randint(1, 8)}"
        out.append((cust, D(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 40)), rng.randint(1, 5)))
    return out


def test_asof_rows_match_brute_force(spark):
    rng = random.Random(7)
    facts = _random_sales(rng, 400)
    anchors = [(f"c{i}", D(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 40))) for i in range(1, 10)]
    anchors += [("hot", D(2021, 1, 20)), ("hot", D(2021, 1, 20))]  # a re-sent anchor
    f = spark.createDataFrame(facts, "k string, t date, v int")
    a = spark.createDataFrame(anchors, "k string, at date")
    for direction in ["forward", "backward"]:
        got = Counter(tuple(r) for r in asof_rows(a, f, "k", "at", "t", direction).select("k", "t", "v").collect())
        expected = Counter()
        for k, at in set(anchors):
            if direction == "forward":
                cand = [t for kk, t, _ in facts if kk == k and t > at]
                best = min(cand) if cand else None
            else:
                cand = [t for kk, t, _ in facts if kk == k and t < at]
                best = max(cand) if cand else None
            expected.update((kk, t, v) for kk, t, v in facts if kk == k and t == best)
        assert got == expected


def test_keep_extremes_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 2)], "g string, v int")
    assert sorted(tuple(r) for r in keep_extremes(df, ["g"], "v").collect()) == [("a", 3), ("a", 3), ("b", 2)]


def test_interval_join_matches_brute_force(spark):
    utc = dt.timezone.utc
    base = dt.datetime(2024, 1, 1, tzinfo=utc)
    rng = random.Random(3)
    points = [(i, base + dt.timedelta(seconds=rng.randint(0, 20 * 86400))) for i in range(300)]
    points.append((999, base + dt.timedelta(days=5, hours=23, minutes=59, seconds=59)))  # exactly on an end
    intervals = [
        ("x", base + dt.timedelta(days=1), base + dt.timedelta(days=5, hours=23, minutes=59, seconds=59)),
        ("y", base + dt.timedelta(days=4), base + dt.timedelta(days=9)),  # overlaps x
        ("z", base + dt.timedelta(days=15, hours=6), base + dt.timedelta(days=15, hours=7)),
    ]
    p = spark.createDataFrame(points, "id int, at timestamp")
    iv = spark.createDataFrame(intervals, "name string, lo timestamp, hi timestamp")
    got = Counter((r["id"], r["name"]) for r in interval_join(p, iv, "at", "lo", "hi").collect())
    expected = Counter()
    for pid, at in points:
        hits = [n for n, lo, hi in intervals if lo <= at <= hi]
        expected.update((pid, n) for n in hits) if hits else expected.update([(pid, None)])
    assert got == expected


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    data = [("big", rng.randint(0, 50)) for _ in range(2000)] + [("small", v) for v in (5, 1, 9, 9)]
    data.append(("one", 42))
    df = spark.createDataFrame(data, "g string, v long")
    ps = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", ps).collect()}
    groups = defaultdict(list)
    for g, v in data:
        groups[g].append(v)
    for g, values in groups.items():
        s = sorted(values)
        for name, p in ps.items():
            pos = Decimal(str(p)) * (len(s) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(s) - 1)
            want = Decimal(s[lo]) + (pos - lo) * (s[hi] - s[lo])
            assert got[g][name].quantize(Decimal("0.000001"), ROUND_HALF_UP) == want.quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            ), (g, name)


def test_pair_statistics_without_pairs_match_brute_force(spark):
    rng = random.Random(5)
    a = [(k, D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400))) for k in range(30) for _ in range(rng.randint(0, 3))]
    b = [(k, D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 800))) for k in range(30) for _ in range(rng.randint(0, 3))]
    adf = spark.createDataFrame(a, "k int, d date")
    bdf = spark.createDataFrame(b, "k int, d date")
    gaps = [(bd - ad).days for ka, ad in a for kb, bd in b if ka == kb]
    totals = pair_gap_totals(adf, bdf, "k", "d").agg(F.sum("pairs"), F.sum("gap_days")).first()
    assert (totals[0] or 0, totals[1] or 0) == (len(gaps), sum(gaps))
    edges = [0, 29, 57, 85, 113, 141, 169, 197, 225, 253, 281, 309, 337, 365]

    def bin_of(g):
        if g < edges[0]:
            return 0
        return max(i for i, e in enumerate(edges, 1) if g >= e)

    expected = Counter(bin_of(g) for g in gaps)
    got = {r["bin"]: r["pairs"] for r in pair_gap_histogram(adf, bdf, "k", "d", edges).collect()}
    assert got == dict(expected)


def test_consecutive_runs_merge_back_to_back_stays(spark):
    stays = [(1, 1, D(2020, 1, 1), D(2020, 1, 5)), (1, 1, D(2020, 1, 6), D(2020, 1, 9)),
             (1, 2, D(2020, 1, 10), D(2020, 1, 12)), (1, 1, D(2020, 1, 13), D(2020, 1, 20)),
             (2, 3, D(2020, 1, 1), D(9999, 12, 31))]
    df = spark.createDataFrame(stays, "c int, node int, s date, e date")
    got = sorted(tuple(r) for r in consecutive_runs(df, "c", "s", "node", "s", "e").select("c", "node", "s", "e", "rows").collect())
    assert got == [(1, 1, D(2020, 1, 1), D(2020, 1, 9), 2), (1, 1, D(2020, 1, 13), D(2020, 1, 20), 1),
                   (1, 2, D(2020, 1, 10), D(2020, 1, 12), 1), (2, 3, D(2020, 1, 1), D(9999, 12, 31), 1)]


def test_month_end_balances_carry_idle_months(spark):
    txns = [(1, D(2020, 1, 5), 100), (1, D(2020, 1, 20), -30), (1, D(2020, 4, 2), 10), (2, D(2020, 3, 31), -5),
            (3, D(2021, 1, 1), 7)]
    df = spark.createDataFrame(txns, "c int, d date, amt long")
    got = sorted(tuple(r) for r in month_end_balances(df, "c", "d", "amt", D(2020, 5, 1)).collect())
    assert got == [(1, D(2020, 1, 1), 70), (1, D(2020, 2, 1), 70), (1, D(2020, 3, 1), 70), (1, D(2020, 4, 1), 80),
                   (1, D(2020, 5, 1), 80), (2, D(2020, 3, 1), -5), (2, D(2020, 4, 1), -5), (2, D(2020, 5, 1), -5)]


def test_dealt_rows_fill_more_partitions_when_there_are_more(spark):
    rows = spark.range(6000).withColumn("key", F.col("id") % 500)
    dealt = deal_rows(rows, "key", rows_per_partition=100).groupBy(F.spark_partition_id().alias("part"), "key").count().collect()
    assert len(dealt) == 500 and all(r["count"] == 12 for r in dealt)  # no key is split
    sizes = {part: sum(r["count"] for r in dealt if r["part"] == part) for part in {r["part"] for r in dealt}}
    assert len(sizes) > 50 and max(sizes.values()) < 600
