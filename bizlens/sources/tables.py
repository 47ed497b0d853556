"""Reading raw tables and writing report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import warehouse_root
from bizlens.sources.schemas import SCHEMAS

#: Files that a stream reads at once, by their size: enough to keep a cluster busy.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one raw table as a file stream, oldest file first.

    A micro-batch takes ``files_per_batch`` files or, by default, as many as make
    ``BATCH_BYTES``, so that a backlog of small files is read together.

    The table may be a single Parquet file or a folder that keeps receiving
    new files. The file stream source only accepts a single file through a
    glob, so the path is given as one that matches exactly the table's name.
    """
    exact_glob = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(exact_glob)
    )


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Location of a report table: ``out_dir/name`` or the session warehouse."""
    root = out_dir.rstrip("/") if out_dir else f"{warehouse_root(spark)}/bizlens"
    return f"{root}/{name}"


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier run.

    The write is a full overwrite, so a rerun never appends. The returned
    DataFrame reads the table back, which also cuts the lineage of whatever
    produced it.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_table(df: DataFrame, database: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Save ``df`` as the table ``database.name``, replacing an earlier one, and return it as read back.

    Creates the database if need be. The files lie under ``out_dir`` or the
    warehouse, so a new session without a shared catalogue can publish again.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    path = output_path(spark, f"{database}/{name}", out_dir)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register raw tables as session temp views named after the tables.

    Lets the same data be queried with ``spark.sql``; the views read with the
    declared schemas, so SQL and DataFrame reports see identical types.
    Returns the registered names.
    """
    chosen = names or list(SCHEMAS)
    for name in chosen:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return chosen
