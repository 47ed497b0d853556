"""Expected rows, worked out by hand, for the order report, campaign uplift and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.functions import round_ratio
from bizlens.plans import clickstream, delivery
from bizlens.sources.schemas import SCHEMAS


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_order_report(spark, scratch):
    at = dt.datetime(2021, 1, 1, 18, 0, 0)
    lines = [(1, 7, 1, "", "", at), (1, 7, 1, "", "", at), (2, 8, 2, None, None, at), (3, 9, 1, "", "", at), (4, 9, 1, "", "", at)]
    runs = [
        (1, 5, "2021-01-01 19:15:30", "20km", "115 minutes", None),
        (2, 5, "null", "null", "0", "null"),
        (3, 6, "2021-01-01 18:10:00", "5", "10", "Restaurant Cancellation"),
        (9, 6, "2021-01-01 18:10:00", "5", "10", ""),
    ]
    data = write(spark, f"{scratch}/orders", pizza_orders=lines, runner_orders=runs)
    got = sorted(tuple(r) for r in delivery.delivery_order_report(spark, data, out_dir=f"{scratch}/report").collect())
    assert got == [
        (1, 7, 5, at, dt.datetime(2021, 1, 1, 19, 15, 30), 75, 115, Decimal("10.43"), 2),
        (2, 8, 5, at, None, None, 0, None, 1),
    ]


def test_campaign_uplift(spark, scratch):
    at = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)
    kinds = {"a": [1, 4, 5, 3], "b": [1, 5], "c": [1, 4], "d": [4, 3], "e": [1, 4], "f": [1]}
    events = [(v, "c1", 1, kind, i, at) for v, ks in kinds.items() for i, kind in enumerate(ks, 1)]
    users = [(1, "c1", dt.datetime(2024, 1, 1))]
    data = write(spark, f"{scratch}/shop", web_events=events, web_users=users, page_hierarchy=[(1, "Home", None, None)])
    (got,) = clickstream.click_campaign_uplift(spark, data).collect()
    rates = [Decimal("50.00"), Decimal("33.33"), Decimal("0.00"), Decimal("16.67"), Decimal("50.00")]
    assert list(got) == ["Seed Sowing Week", 2, 3, 1, *rates]


def test_weekly_signups_pool_years_by_iso_week(spark, scratch):
    days = [dt.date(2021, 1, 1), dt.date(2020, 12, 31), dt.date(2021, 1, 4), dt.date(2022, 1, 3)]
    data = write(spark, f"{scratch}/couriers", runners=list(enumerate(days)))
    assert sorted(tuple(r) for r in delivery.delivery_weekly_signups(spark, data).collect()) == [(1, 2), (53, 2)]


def test_ratios_beyond_64_bits(spark):
    big = F.lit("20000000000000000001").cast("decimal(38,0)")
    row = spark.range(1).select(round_ratio(big, F.lit(2).cast("decimal(38,0)") * F.lit(10**15), 2)).first()
    assert row[0] == Decimal("10000.00")
