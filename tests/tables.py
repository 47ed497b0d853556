"""Helpers that write small hand-built tables for tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from bizlens.sources.schemas import SCHEMAS


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table as ``<root>/<name>.parquet`` with its declared schema; return root."""
    root = root or tempfile.mkdtemp(prefix="bizlens-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


def rows(df, order: list[str] | None = None) -> list[tuple]:
    cols = order or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
