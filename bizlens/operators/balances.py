"""Running balances of signed ledger amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def signed_amount(txn_type: str = "txn_type", amount: str = "txn_amount") -> Column:
    """Deposits add, purchases and withdrawals subtract; NULL amounts add nothing."""
    t, a = F.col(txn_type), F.coalesce(F.col(amount).cast("bigint"), F.lit(0))
    return (
        F.when(t == "deposit", a)
        .when(t.isin("purchase", "withdrawal"), -a)
        .otherwise(F.lit(0).cast("bigint"))
    )


def month_end_balances(
    txns: DataFrame, key: str, date_col: str, amount_col: str, last_month: dt.date
) -> DataFrame:
    """Balance at the end of every calendar month, idle months carried forward.

    One row per (key, month) from the month of the key's first transaction up
    to ``last_month`` inclusive; ``month`` is the first day. Amounts are netted
    per (key, month) with map-side combining first, so the window holds a key's
    active months only; each then stands for the months up to the next one.
    """
    end = F.trunc(F.lit(last_month).cast("date"), "month")
    month = F.trunc(F.col(date_col), "month")
    net = txns.where(month <= end).groupBy(key, month.alias("month")).agg(F.sum(amount_col).alias("_net"))
    by_month = Window.partitionBy(key).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end)
    return net.select(
        key,
        F.sum("_net").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("closing_balance"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("_months"),
    ).select(key, F.explode("_months").alias("month"), "closing_balance")
