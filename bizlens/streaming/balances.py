"""Month-end balances kept current by merging batches of transactions.

Transactions arrive in batches of whole days, in date order. Each batch keeps
its customers' net amounts by month; balances are running sums of the nets of
all batches, with idle months filled in when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import month_end_balances, signed_amount
from bizlens.sources import read_table
from bizlens.streaming.batches import read_batches, state_path, write_batch

LAST_MONTH = dt.date(2021, 12, 1)
NETS = "customer_id bigint, month date, net bigint"


def merge_balance_batch(txns: DataFrame, path: str, first_day: dt.date) -> None:
    """Merge the transactions of a batch that begins on ``first_day``; merged again, it replaces itself."""
    month = F.trunc("txn_date", "month").alias("month")
    write_batch(txns.groupBy("customer_id", month).agg(F.sum(signed_amount()).alias("net")), path, first_day)


def balances(spark: SparkSession, path: str, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Closing balance per customer and month, from the nets of all batches."""
    return month_end_balances(read_batches(spark, path, NETS), "customer_id", "month", "net", last_month)


def day_batches(txns: DataFrame, days_per_batch: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each batch, from the range of dates present."""
    start, last = txns.agg(F.min("txn_date"), F.max("txn_date")).first()
    step = dt.timedelta(days=days_per_batch)
    return [(start + i * step, start + (i + 1) * step - dt.timedelta(days=1)) for i in range((last - start) // step + 1)] if start else []


def ledger_balance_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days_per_batch: int = 92,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Feed the transactions to the balance table in batches of days and return the balances.

    Starts with the last batch merged before, which a stop may have cut short and new days
    may have joined, so an interrupted run resumes there.
    """
    path = state_path(spark, "ledger_balance_upsert", data_dir, out_dir)
    txns = read_table(spark, data_dir, "account_txns")
    latest = read_batches(spark, path, NETS).agg(F.max("batch")).first()[0]
    if latest:
        txns = txns.where(F.col("txn_date") >= F.lit(dt.date.fromisoformat(latest)))
    for first, last in day_batches(txns, days_per_batch):
        merge_balance_batch(txns.where(F.col("txn_date").between(F.lit(first), F.lit(last))), path, first)
    return balances(spark, path, last_month)
