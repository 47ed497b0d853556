"""Frequent sets and sequences, and the rules that follow from them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _support(least: int, rows: int) -> float:
    """The share of ``rows`` that stands for ``least`` rows; half a row below, so that rounding can't lift it."""
    return min(1.0, (least - 0.5) / rows) if rows else 1.0


def least_rows(min_share: float, rows: int) -> int:
    """The smallest whole number of rows that is at least ``min_share`` of all."""
    return max(1, -(-round(min_share * 1_000_000) * rows // 1_000_000))


def association_rules(baskets: DataFrame, items: str, min_share: float) -> DataFrame:
    """Rules ``if_items`` -> ``then_item`` from every set of two or more items in at least ``min_share`` of the baskets.

    ``items`` is an array without repeats. ``baskets`` counts those with the whole set, ``confidence`` is their
    share of those with ``if_items``, and ``lift`` is that share over the one of ``then_item`` in all baskets.
    """
    baskets = baskets.select(items).persist()
    total = baskets.count()
    model = FPGrowth(itemsCol=items, minSupport=_support(least_rows(min_share, total), total)).fit(baskets)
    found = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets")).persist()
    baskets.unpersist()
    rules = found.where(F.size("items") > 1).withColumn("then_item", F.explode("items")).withColumn(
        "if_items", F.filter("items", lambda i: i != F.col("then_item"))
    )
    known = found.select(F.col("items").alias("if_items"), F.col("baskets").cast("double").alias("_if"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("baskets").cast("double").alias("_then"))
    return rules.join(known, "if_items").join(single, "then_item").select(
        "if_items", "then_item", "baskets", (F.col("baskets") / F.col("_if")).alias("confidence"),
        (F.col("baskets") * float(total) / (F.col("_if") * F.col("_then"))).alias("lift"),
    )


def frequent_sequences(sequences: DataFrame, steps: str, least: int, max_length: int = 1000) -> DataFrame:
    """Every sequence of single items that at least ``least`` rows hold in order, gaps allowed.

    ``steps`` is an array of arrays: the items of each step. A row counts once. Returns
    ``path`` (an array of items) and ``freq``.
    """
    sequences = sequences.select(steps).persist()
    rows = sequences.count()
    if rows < least:
        sequences = sequences.limit(0)
    miner = PrefixSpan(minSupport=_support(least, rows), maxPatternLength=max_length, sequenceCol=steps)
    found = miner.findFrequentSequentialPatterns(sequences)
    alone = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
    return alone.select(F.flatten("sequence").alias("path"), "freq")
