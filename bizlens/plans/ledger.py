"""Account ledger: node allocations, transaction totals and month-end balances.

Inputs: ``node_allocations`` (consecutive validity intervals per customer; the
open one ends on 9999-12-31) and ``account_txns`` (unsigned amounts whose
sign comes from the transaction type). Every per-customer step aggregates
first and windows over at most one row per customer-day or customer-month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_name, round_decimal, round_ratio
from bizlens.operators import (
    approx_percentiles,
    consecutive_runs,
    exact_percentiles,
    month_end_balances,
    signed_amount,
)
from bizlens.operators.fifo import fifo_lots
from bizlens.sources import read_table

OPEN_END_YEAR = 9999
LAST_MONTH = dt.date(2021, 12, 1)
PERCENTILES = {"median": 0.5, "percentile_80": 0.8, "percentile_95": 0.95}


def _allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_allocations")


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_txns")


def _closed(alloc: DataFrame) -> DataFrame:
    return alloc.where(F.year("end_date") != OPEN_END_YEAR)


def _node_days(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    """Days summed per key over closed allocations; separate stays on one node add up."""
    closed = _closed(_allocations(spark, data_dir))
    return closed.groupBy(*keys).agg(
        F.sum(F.datediff("end_date", "start_date")).cast("bigint").alias("days")
    )


def ledger_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node ids across all regions."""
    return _allocations(spark, data_dir).agg(F.count_distinct("node_id").cast("bigint").alias("count"))


def ledger_nodes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation rows per region (rows, not distinct nodes, as the legacy definition counts)."""
    return _allocations(spark, data_dir).groupBy("region_id").agg(F.count(F.lit(1)).alias("nodes"))


def ledger_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per region."""
    return _allocations(spark, data_dir).groupBy("region_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers")
    )


def ledger_allocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summed days per (customer, node) over closed allocations, 1 dp."""
    days = _node_days(spark, data_dir, ["customer_id", "node_id"])
    return days.agg(round_ratio(F.sum("days"), F.count(F.lit(1)), 1).alias("avg_days"))


def ledger_allocation_days_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of uninterrupted stays on a node, back-to-back allocations merged, 1 dp."""
    stays = consecutive_runs(
        _allocations(spark, data_dir), "customer_id", "start_date", "node_id", "start_date", "end_date"
    )
    closed = _closed(stays)
    days = F.datediff("end_date", "start_date")
    return closed.agg(round_ratio(F.sum(days), F.count(F.lit(1)), 1).alias("avg_days"))


def ledger_allocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean, median, 80th and 95th percentile of per-node days, 1 dp."""
    days = _node_days(spark, data_dir, ["region_id", "customer_id", "node_id"])
    means = days.groupBy("region_id").agg(round_ratio(F.sum("days"), F.count(F.lit(1)), 1).alias("avg_days"))
    pct = exact_percentiles(days, ["region_id"], "days", PERCENTILES)
    rounded = pct.select("region_id", *[round_decimal(n, 1).alias(n) for n in PERCENTILES])
    return means.join(rounded, "region_id")


def ledger_allocation_percentiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per region: sketch-based 50th, 80th and 95th percentile of per-node days."""
    days = _node_days(spark, data_dir, ["region_id", "customer_id", "node_id"])
    ps = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
    out = approx_percentiles(days, ["region_id"], "days", ps, accuracy)
    return out.select("region_id", *[F.col(n).cast("bigint").alias(n) for n in ps])


def ledger_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total amount per transaction type."""
    return _txns(spark, data_dir).groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("count"), F.sum("txn_amount").cast("bigint").alias("total_amount")
    )


def ledger_deposit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall deposit count and mean deposit amount, 2 dp."""
    dep = _txns(spark, data_dir).where(F.col("txn_type") == "deposit")
    return dep.agg(
        F.count(F.lit(1)).alias("deposits"),
        round_ratio(F.sum("txn_amount"), F.count("txn_amount"), 2).alias("avg_deposit_amount"),
    )


def ledger_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month name (years pooled): customers with 2+ deposits and some spending."""
    t = F.col("txn_type")
    per = _txns(spark, data_dir).groupBy("customer_id", month_name("txn_date").alias("month")).agg(
        F.count_if(t == "deposit").alias("_dep"),
        F.count_if(t.isin("purchase", "withdrawal")).alias("_spend"),
    )
    active = per.where((F.col("_dep") > 1) & (F.col("_spend") >= 1))
    return active.groupBy("month").agg(F.count(F.lit(1)).alias("customers"))


def ledger_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance on each customer's last active day of each month name.

    Month names pool years, so for a month seen in two years only the later
    value survives; months without transactions have no row. That is the
    legacy definition; see ``ledger_closing_balance_fixed``.
    """
    daily = _txns(spark, data_dir).groupBy("customer_id", "txn_date").agg(
        F.sum(signed_amount()).alias("_net")
    )
    w = Window.partitionBy("customer_id").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = daily.withColumn("_bal", F.sum("_net").over(w))
    latest = F.max_by(F.col("_bal"), F.col("txn_date"))
    return running.groupBy("customer_id", month_name("txn_date").alias("month")).agg(
        latest.cast("bigint").alias("closing_balance")
    )


def closing_balances(txns: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Month-end balance per customer and calendar month, idle months carried forward."""
    signed = txns.select("customer_id", "txn_date", signed_amount().alias("_amt"))
    return month_end_balances(signed, "customer_id", "txn_date", "_amt", last_month)


def ledger_closing_balance_fixed(
    spark: SparkSession, data_dir: str, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Balance at the end of every calendar month from the first transaction to ``last_month``."""
    return closing_balances(_txns(spark, data_dir), last_month)


def ledger_balance_growth(
    spark: SparkSession, data_dir: str, threshold_pct: int = 5, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Per month: customers with a previous month, how many grew by more than 5%, and the share.

    Grown means ``close - prev > threshold * |prev|``, compared in integers.
    """
    bal = closing_balances(_txns(spark, data_dir), last_month)
    w = Window.partitionBy("customer_id").orderBy("month")
    with_prev = bal.withColumn("_prev", F.lag("closing_balance").over(w)).where(F.col("_prev").isNotNull())
    grown = (F.col("closing_balance") - F.col("_prev")) * 100 > F.abs(F.col("_prev")) * threshold_pct
    per = with_prev.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(grown).alias("grown")
    )
    return per.select("month", "customers", "grown", round_ratio("grown", "customers", 2, factor=100).alias("pct"))


def _node_at_month_end(allocations: DataFrame, last_month: dt.date) -> DataFrame:
    """The node each customer is on at every month end up to ``last_month``.

    Allocations are written out by the months whose last day they cover, so the
    balances can be joined by month instead of by a range of dates. Where
    several cover one day, the latest start holds, then the highest region and node.
    """
    next_day = F.date_add(F.least("end_date", F.last_day(F.lit(last_month))), 1)
    first, last = F.trunc("start_date", "month"), F.add_months(F.trunc(next_day, "month"), -1)
    place = F.struct("start_date", "region_id", "node_id")
    held = allocations.where(first <= last).select(
        "customer_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"), place.alias("place")
    )
    latest = held.groupBy("customer_id", "month").agg(F.max("place").alias("place"))
    return latest.select("customer_id", "month", "place.region_id", "place.node_id")


def ledger_node_balances(spark: SparkSession, data_dir: str, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Customers on each storage node at every month end, and the sum of their balances.

    Balances are those of ``ledger_closing_balance_fixed``. Customers who are on
    no node that day are left out of the month. Node ids repeat across regions.
    """
    nodes = _node_at_month_end(_allocations(spark, data_dir), last_month)
    held = closing_balances(_txns(spark, data_dir), last_month).join(nodes, ["customer_id", "month"])
    return held.groupBy("month", "region_id", "node_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("closing_balance").cast("bigint").alias("total_balance")
    )


def ledger_nodes_by_region_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes per region."""
    return _allocations(spark, data_dir).groupBy("region_id").agg(
        F.count_distinct("node_id").cast("bigint").alias("nodes")
    )


def ledger_allocation_percentiles_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean and exact percentiles of uninterrupted stay lengths, 1 dp."""
    stays = consecutive_runs(
        _allocations(spark, data_dir), "customer_id", "start_date", "node_id", "start_date", "end_date",
        carry=["region_id"],
    )
    days = _closed(stays).select("region_id", F.datediff("end_date", "start_date").cast("bigint").alias("days"))
    means = days.groupBy("region_id").agg(round_ratio(F.sum("days"), F.count(F.lit(1)), 1).alias("avg_days"))
    pct = exact_percentiles(days, ["region_id"], "days", PERCENTILES)
    return means.join(pct.select("region_id", *[round_decimal(n, 1).alias(n) for n in PERCENTILES]), "region_id")


def ledger_deposit_summary_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer averages: deposits per customer and mean deposit amount per customer, 2 dp.

    Each customer's deposit count and mean amount are computed first and then
    averaged over customers, so busy customers do not dominate.
    """
    dep = _txns(spark, data_dir).where(F.col("txn_type") == "deposit")
    per = dep.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("txn_amount").alias("_sum"),
        F.count("txn_amount").alias("_amounts"),
    )
    mean_amount = F.col("_sum").cast("decimal(20,0)") / F.col("_amounts").cast("decimal(20,0)")
    return per.agg(
        round_ratio(F.sum("_n"), F.count(F.lit(1)), 2).alias("avg_deposits"),
        F.round(F.avg(mean_amount), 2).cast("decimal(20,2)").alias("avg_deposit_amount"),
    )


def ledger_active_customers_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: customers with 2+ deposits and some spending that month."""
    t = F.col("txn_type")
    per = _txns(spark, data_dir).groupBy("customer_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.count_if(t == "deposit").alias("_dep"),
        F.count_if(t.isin("purchase", "withdrawal")).alias("_spend"),
    )
    active = per.where((F.col("_dep") > 1) & (F.col("_spend") >= 1))
    return active.groupBy("month").agg(F.count(F.lit(1)).alias("customers"))


def ledger_money_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long money stays in an account: its mean age in days when it is spent or withdrawn, by customer and month.

    The oldest deposits leave first. Money taken out before as much was deposited
    is ``overdrawn`` and has no age.
    """
    amount, kind = F.coalesce("txn_amount", F.lit(0)).cast("bigint"), F.col("txn_type")
    flows = _txns(spark, data_dir).groupBy("customer_id", "txn_date").agg(
        F.sum(F.when(kind == "deposit", amount).otherwise(0)).alias("paid_in"),
        F.sum(F.when(kind.isin("purchase", "withdrawal"), amount).otherwise(0)).alias("taken_out"),
    )
    lots = fifo_lots(flows, "customer_id", "txn_date", "paid_in", "taken_out")
    units, age = F.col("units"), F.datediff("out_day", "in_day")
    return lots.groupBy("customer_id", F.trunc("out_day", "month").alias("month")).agg(
        F.sum(units).alias("taken_out"),
        F.coalesce(F.sum(F.when(age.isNull() | (age < 0), units)), F.lit(0)).alias("overdrawn"),
        (F.sum(F.when(age >= 0, units * age)) / F.sum(F.when(age >= 0, units))).alias("mean_age_days"),
    )
