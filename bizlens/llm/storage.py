"""Intermediate tables that must outlive the executors that computed them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bizlens.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it as read back.

    Cuts the lineage: later jobs read the files instead of computing ``df``
    again, also after an executor is lost. Every call writes a folder of its
    own; the cluster expires old ones as it does with Spark's checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/bizlens-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
