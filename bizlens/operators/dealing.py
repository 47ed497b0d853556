"""Rows dealt out by key, over as many partitions as there are rows for."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 500_000


def partitions_for(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions that hold about ``rows_per_partition`` of ``rows`` each, and at least one for each core.

    Counting the rows of Parquet files reads only their footers.
    """
    return max(-(-rows.count() // rows_per_partition), rows.sparkSession.sparkContext.defaultParallelism)


def deal_rows(rows: DataFrame, *keys: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Bring rows with equal ``keys`` together, in partitions of about ``rows_per_partition`` rows.

    A task that sorts or groups a partition then needs the same memory however large the table is.
    """
    return rows.repartition(partitions_for(rows, rows_per_partition), *keys)
