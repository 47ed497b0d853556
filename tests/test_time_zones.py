"""Reports give the same answer whatever the session time zone is."""

from __future__ import annotations

import pytest

from bizlens.registry import REPORTS
from tests.tables import rows

TIME_SENSITIVE = [
    "click_monthly_visits", "click_monthly_visits_fixed", "click_visit_summary_fixed", "click_impression_reach",
    "click_campaign_comparison", "delivery_hourly_volume", "delivery_weekday_volume", "delivery_pickup_minutes",
    "delivery_weekly_signups", "sales_clean_weekly", "subs_trials_by_month",
]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_result_in_other_session_zones(spark, sf0001, scratch, name):
    fn = REPORTS[name]
    kwargs = {"out_dir": f"{scratch}/tz"} if "out_dir" in fn.__code__.co_varnames else {}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = rows(fn(spark, sf0001, **kwargs))
        for zone in ["America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(fn(spark, sf0001, **kwargs)) == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
