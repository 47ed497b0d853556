"""Subscription lifecycle: plan transitions, churn, point-in-time state, time to upgrade.

Input: ``plan_changes``, a state log in which a plan holds from its row's
``start_date`` until the customer's next row. Re-sent rows are identical
copies and are dropped wherever a report says so. Each customer's history is
short, so windows partitioned by customer stay small per task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_name, round_ratio
from bizlens.operators import latest_state, spells, top_k
from bizlens.operators.pairs import pair_gap_histogram, pair_gap_totals
from bizlens.operators.survival import survival_curve
from bizlens.sources import output_path, read_table, replace_table
from bizlens.sources.catalogs import BASIC_MONTHLY, CHURN, MONTHLY_VALUE, PLAN_PRICES, PRO_ANNUAL, PRO_MONTHLY, TRIAL


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_changes")


def _distinct_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).distinct()


def _plan_spells(log: DataFrame) -> DataFrame:
    s = spells(log, "customer_id", "start_date", "plan_id")
    return s.select(
        "customer_id", "plan_id", "start_date", "next_plan_id", "next_start_date"
    )


def _all_customers(log: DataFrame) -> DataFrame:
    """One row: the number of distinct customers, used as a scalar denominator."""
    return log.agg(F.count_distinct("customer_id").alias("_customers"))


def subs_journey(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] | None = None
) -> DataFrame:
    """Plan history of chosen customers (default: the three smallest ids present)."""
    log = _distinct_log(spark, data_dir)
    if customer_ids is None:
        ids = top_k(log.select("customer_id").distinct(), [F.col("customer_id").asc()], 3)
        chosen = log.join(F.broadcast(ids), "customer_id", "left_semi")
    else:
        chosen = log.where(F.col("customer_id").isin(list(customer_ids)))
    return chosen.select("customer_id", "plan_id", "start_date")


def subs_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscription customers ever."""
    return _log(spark, data_dir).agg(F.count_distinct("customer_id").cast("bigint").alias("customer_count"))


def subs_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial starts per calendar month, years pooled."""
    trials = _log(spark, data_dir).where(F.col("plan_id") == TRIAL).distinct()
    return trials.groupBy(
        F.month("start_date").alias("month"), month_name("start_date").alias("month_name")
    ).agg(F.count(F.lit(1)).alias("count"))


def subs_starts_since(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Plan starts on or after ``since``, per plan."""
    rows = _log(spark, data_dir).where(F.col("start_date") >= F.lit(since)).distinct()
    return rows.groupBy("plan_id").agg(F.count(F.lit(1)).alias("count"))


def subs_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rows and their percentage of distinct customers (unrounded)."""
    log = _distinct_log(spark, data_dir)
    agg = log.agg(
        F.count_if(F.col("plan_id") == CHURN).alias("churn_count"),
        F.count_distinct("customer_id").alias("_customers"),
    )
    return agg.select(
        "churn_count",
        (F.col("churn_count").cast("double") * 100.0 / F.col("_customers").cast("double")).alias("churn_pct"),
    )


def subs_trial_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who churned straight after their trial, and their share, 1 dp."""
    log = _distinct_log(spark, data_dir)
    s = _plan_spells(log)
    agg = s.agg(
        F.count_if((F.col("plan_id") == TRIAL) & (F.col("next_plan_id") == CHURN)).alias("customers_churned"),
        F.count_distinct("customer_id").alias("_customers"),
    )
    return agg.select(
        "customers_churned",
        round_ratio("customers_churned", "_customers", 1, factor=100).alias("churn_percentage"),
    )


def subs_post_trial_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan taken right after each trial (NULL: none yet), customers and share, 1 dp."""
    log = _distinct_log(spark, data_dir)
    after = _plan_spells(log).where(F.col("plan_id") == TRIAL)
    per_plan = after.groupBy(F.col("next_plan_id").alias("next_plan")).agg(
        F.count_distinct("customer_id").alias("customer_plan")
    )
    total = _all_customers(log).scalar()
    return per_plan.select(
        "next_plan", "customer_plan",
        round_ratio("customer_plan", total, 1, factor=100).alias("churn_percentage"),
    )


def subs_plan_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Customers on each plan at ``as_of`` and their share of customers seen by then, 1 dp."""
    kept = _log(spark, data_dir).where(F.col("start_date") <= F.lit(as_of)).distinct()
    current = latest_state(kept, "customer_id", "start_date", "plan_id")
    per_plan = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    total = kept.agg(F.count_distinct("customer_id")).scalar()
    return per_plan.select(
        "plan_id", "customers", round_ratio(F.col("customers"), total, 1, factor=100).alias("churn_percentage")
    )


def subs_annual_upgrades(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Distinct customers who started the annual plan on or before ``until``."""
    rows = _log(spark, data_dir).where((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") <= F.lit(until)))
    return rows.agg(F.count_distinct("customer_id").cast("bigint").alias("customer_count"))


def _trial_and_annual(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log = _distinct_log(spark, data_dir)
    trials = log.where(F.col("plan_id") == TRIAL).select("customer_id", "start_date")
    annual = log.where(F.col("plan_id") == PRO_ANNUAL).select("customer_id", "start_date")
    return trials, annual


def subs_days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days over every (trial, annual) pair of a customer, 1 dp."""
    trials, annual = _trial_and_annual(spark, data_dir)
    totals = pair_gap_totals(trials, annual, "customer_id", "start_date")
    return totals.agg(
        round_ratio(F.sum("gap_days"), F.sum("pairs"), 1).alias("avg_days_to_annual_upgrade")
    )


def histogram_edges(lo: int, hi: int, n: int) -> list[int]:
    """Integer lower bounds of bins 1..n+1 for ``floor((d - lo) * n / (hi - lo)) + 1``."""
    return [lo + math.ceil(i * (hi - lo) / n) for i in range(n)] + [hi]


def subs_upgrade_histogram(
    spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 365, n: int = 13, label_width: int = 30
) -> DataFrame:
    """Trial-to-annual pairs in ``n`` equal bins over [lo, hi), with overflow bins.

    Bins are labelled ``'(b-1)*30 - b*30 days'`` although they are
    ``(hi - lo) / n`` days wide; the labels follow the legacy definition.
    """
    trials, annual = _trial_and_annual(spark, data_dir)
    hist = pair_gap_histogram(trials, annual, "customer_id", "start_date", histogram_edges(lo, hi, n))
    b = F.col("bin")
    label = F.format_string("%d - %d days", (b - 1) * label_width, b * label_width)
    return hist.select(label.alias("bucket"), F.col("pairs").alias("num_of_customers"))


def _within(year: int) -> Column:
    """Whether ``start_date`` lies in ``year``, as bounds that the Parquet scan can use."""
    return F.col("start_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def subs_downgrades(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Direct pro-monthly -> basic-monthly transitions among rows dated in ``year``.

    Rows are filtered to the year before transitions are formed, so a plan
    begun the year before is missed; that is the legacy definition.
    """
    log = _log(spark, data_dir).where(_within(year)).distinct()
    s = _plan_spells(log)
    return s.agg(
        F.count_if((F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan_id") == BASIC_MONTHLY)).alias("count")
    )


def subs_downgrades_fixed(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Direct pro-monthly -> basic-monthly transitions that took effect in ``year``."""
    s = _plan_spells(_distinct_log(spark, data_dir))
    hit = (
        (F.col("plan_id") == PRO_MONTHLY)
        & (F.col("next_plan_id") == BASIC_MONTHLY)
        & (F.year("next_start_date") == year)
    )
    return s.agg(F.count_if(hit).alias("count"))


def subs_plan_spells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One spell per distinct plan change with the next plan and its start, written as a table."""
    path = output_path(spark, "subs_plan_spells", out_dir)
    return replace_table(_plan_spells(_distinct_log(spark, data_dir)), path)


def subs_payments(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Payments that each customer's plans cause up to ``until``, one row each.

    A plan holds until the day before the customer's next start; of several
    started on one day the highest id holds. It is paid on its start and then
    every month or year on that day of the month, or on the month's last day
    where the month is shorter. A new start is paid in full, without refunds.
    """
    starts = (
        _log(spark, data_dir)
        .where(F.col("start_date") <= F.lit(until))
        .groupBy("customer_id", "start_date")
        .agg(F.max("plan_id").alias("plan_id"))
    )
    next_start = F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    last_day = F.coalesce(F.date_sub(next_start, 1), F.lit(until))
    prices = spark.createDataFrame(
        [(plan, price, months) for plan, (price, months) in PLAN_PRICES.items()], "plan_id int, price string, step int"
    )
    months_held = (F.year("last_day") - F.year("start_date")) * 12 + F.month("last_day") - F.month("start_date")
    due = F.transform(F.sequence(F.lit(0), months_held, F.col("step")), lambda n: F.add_months("start_date", n))
    return (
        starts.withColumn("last_day", last_day)
        .join(F.broadcast(prices), "plan_id")
        .select("customer_id", F.explode(due).alias("payment_date"), "plan_id", F.col("price").cast("decimal(20,2)").alias("amount"), "last_day")
        .where("payment_date <= last_day")
        .drop("last_day")
    )


def subs_trials_by_month_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial starts per calendar month (years kept apart)."""
    trials = _log(spark, data_dir).where(F.col("plan_id") == TRIAL).distinct()
    return trials.groupBy(F.trunc("start_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("count"))


def subs_annual_upgrades_fixed(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Distinct customers who started the annual plan within ``year`` (both ends bounded)."""
    rows = _log(spark, data_dir).where((F.col("plan_id") == PRO_ANNUAL) & _within(year))
    return rows.agg(F.count_distinct("customer_id").cast("bigint").alias("customer_count"))


def subs_upgrade_histogram_fixed(
    spark: SparkSession, data_dir: str, width: int = 30, bins: int = 12
) -> DataFrame:
    """Trial-to-annual pairs in true ``width``-day bins, with under- and overflow bins.

    Bin ``b`` (1..bins) holds gaps in [(b-1)*width, b*width); bin 0 negative
    gaps and bin ``bins + 1`` gaps of ``bins * width`` days or more.
    """
    trials, annual = _trial_and_annual(spark, data_dir)
    edges = [i * width for i in range(bins + 1)]
    hist = pair_gap_histogram(trials, annual, "customer_id", "start_date", edges)
    b = F.col("bin")
    label = F.format_string("%d - %d days", (b - 1) * width, b * width)
    return hist.select(b.cast("int").alias("bin"), label.alias("bucket"), F.col("pairs").alias("num_of_customers"))


def _plan_by_day(spark: SparkSession, data_dir: str, until: dt.date) -> DataFrame:
    """One row per customer and start date up to ``until``; of several plans started that day the highest id holds."""
    log = _log(spark, data_dir).where(F.col("start_date") <= F.lit(until))
    return log.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))


def subs_survival(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Share of subscribers still subscribed after each number of days (Kaplan-Meier).

    A stay begins with a customer's first paid plan and ends when they first leave
    after that; returns don't count. Stays still open on ``until`` are known to have
    lasted until then, so they are at risk up to that length and never lower the
    share. One row per length at which a stay ended.
    """
    plan, day = F.col("plan_id"), F.col("start_date")
    stays = (
        _plan_by_day(spark, data_dir, until)
        .groupBy("customer_id")
        .agg(F.min(F.when(plan.isin(list(PLAN_PRICES)), day)).alias("begin"), F.collect_set(F.when(plan == CHURN, day)).alias("exits"))
        .where("begin IS NOT NULL")
        .withColumn("end", F.array_min(F.filter("exits", lambda d: d > F.col("begin"))))
    )
    return survival_curve(stays, F.datediff(F.coalesce("end", F.lit(until)), "begin"), F.col("end").isNotNull())


def subs_revenue_movements(spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2022, 12, 1)) -> DataFrame:
    """Each month's change in recurring revenue: new, returning, upgrading, downgrading and lost customers.

    Customers are compared between month ends by the monthly value of their plan.
    Opening revenue plus all movements is the closing revenue.
    """
    end = F.last_day(F.lit(last_month))
    log = _log(spark, data_dir).where(F.col("start_date") <= end)
    at_end = log.groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id"))
    value = F.lit(0).cast("decimal(20,2)")
    for plan, worth in MONTHLY_VALUE.items():
        value = F.when(F.col("plan_id") == plan, F.lit(worth).cast("decimal(20,2)")).otherwise(value)
    history = Window.partitionBy("customer_id").orderBy("month")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    now, before = F.col("now"), F.col("before")
    changes = at_end.withColumn("now", value).select(
        "month", "now", F.coalesce(F.lag("now").over(history), F.lit(0)).alias("before"), (F.coalesce(F.max("now").over(earlier), F.lit(0)) > 0).alias("known")
    )
    movements = {
        "new_revenue": (now - before, (before == 0) & ~F.col("known")),
        "returned": (now - before, (before == 0) & F.col("known")),
        "expansion": (now - before, (before > 0) & (now > before)),
        "contraction": (before - now, (now > 0) & (now < before)),
        "churned": (before, now == 0),
    }
    sums = changes.groupBy("month").agg(*(F.sum(F.when(case, amount)).alias(name) for name, (amount, case) in movements.items()))
    months = log.agg(F.min(F.trunc("start_date", "month")).alias("first")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", F.trunc(F.lit(last_month), "month"), F.expr("interval 1 month"))).alias("month")
    )
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(20,2)")
    filled = months.join(sums, "month", "left").select("month", *(money(F.col(name)).alias(name) for name in movements))
    net = F.col("new_revenue") + F.col("returned") + F.col("expansion") - F.col("contraction") - F.col("churned")
    closing = F.sum(net).over(Window.orderBy("month"))  # one row a month
    return filled.withColumn("closing", closing).select(
        "month", money(F.col("closing") - net).alias("opening"), *movements, money(F.col("closing")).alias("closing")
    )
