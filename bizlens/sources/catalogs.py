"""Small fixed catalogues that the business defines in code, not in data.

Their size is fixed by construction, so broadcasting them is always safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Subscription plans by id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
# Paid plans: price and months between payments.
PLAN_PRICES = {BASIC_MONTHLY: ("9.90", 1), PRO_MONTHLY: ("19.90", 1), PRO_ANNUAL: ("199.00", 12)}
# What a subscriber on a paid plan is worth a month; a year's price is spread over its months.
MONTHLY_VALUE = {BASIC_MONTHLY: "9.90", PRO_MONTHLY: "19.90", PRO_ANNUAL: "16.58"}

# Clickstream event types by id.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
PAGE_VIEW, ADD_TO_CART, PURCHASE, AD_IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5

UTC = dt.timezone.utc

# Marketing campaigns: id, name, first product, last product, closed UTC interval.
CAMPAIGNS = [
    (1, "Seed Sowing Week", 1, 3,
     dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=UTC), dt.datetime(2024, 2, 11, 23, 59, 59, tzinfo=UTC)),
    (2, "Tool Shed Days", 4, 6,
     dt.datetime(2024, 2, 5, 0, 0, 0, tzinfo=UTC), dt.datetime(2024, 2, 18, 23, 59, 59, tzinfo=UTC)),
    (3, "Pot Party", 7, 9,
     dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=UTC), dt.datetime(2024, 4, 30, 23, 59, 59, tzinfo=UTC)),
]


def _epoch_micros(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds()) * 1_000_000 + t.microsecond


def campaigns(spark: SparkSession) -> DataFrame:
    """Campaigns with instant bounds; independent of the session time zone."""
    rows = [
        (cid, name, lo_p, hi_p, _epoch_micros(start), _epoch_micros(end))
        for cid, name, lo_p, hi_p, start, end in CAMPAIGNS
    ]
    df = spark.createDataFrame(
        rows, "campaign_id int, campaign_name string, first_product int, last_product int, "
        "start_us bigint, end_us bigint"
    )
    return df.select(
        "campaign_id", "campaign_name", "first_product", "last_product",
        F.timestamp_micros("start_us").alias("start_date"),
        F.timestamp_micros("end_us").alias("end_date"),
    )


# Menu prices per pizza, the surcharge per extra topping, and courier pay per km.
PIZZA_PRICES = {1: 12, 2: 10}
EXTRA_CHARGE = 1
COURIER_PAY_PER_KM = "0.30"
