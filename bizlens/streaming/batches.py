"""Tables that grow by batches, each kept as a partition of its own.

A batch's rows are written to ``batch=<name>``, so applying it again overwrites
just that partition and changes nothing. Readers combine all partitions; late rows count
like any others. A stream's progress is kept beside its batches, so both start over together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bizlens.session import checkpoint_root


def state_path(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    """Folder of an incremental job's tables, below ``out_dir`` or the shared checkpoint folder; one for each input."""
    root = out_dir.rstrip("/") if out_dir else f"{checkpoint_root(spark)}/bizlens/state"
    return f"{root}/{name}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def write_batch(rows: DataFrame, path: str, batch: object) -> None:
    """Write the rows of one batch, replacing those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/batches/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches, with the name of each as ``batch``; none if there is no batch yet."""
    schema = f"{schema}, batch string"
    try:
        return spark.read.schema(schema).parquet(f"{path}/batches")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_stream(events: DataFrame, path: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Read everything that has arrived since the last run and keep ``summarise`` of each micro-batch."""
    query = (
        events.writeStream.foreachBatch(lambda rows, number: write_batch(summarise(rows), path, number))
        .option("checkpointLocation", f"{path}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
