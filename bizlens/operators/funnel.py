"""Per-visit funnels: views, cart adds and whether the visit bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.catalogs import ADD_TO_CART, PAGE_VIEW, PURCHASE


def visit_item_counts(events: DataFrame, item_col: str) -> DataFrame:
    """Views and adds per (visit, item), with the visit's purchase flag.

    ``events`` carries ``visit_id``, ``event_type`` and ``item_col`` (NULL on
    pages without an item; those rows still count toward the purchase flag).
    The flag is a window over each visit's few pairs, so it needs no second
    join against the purchasing visits.
    """
    t = F.col("event_type")
    pairs = events.groupBy("visit_id", item_col).agg(
        F.count_if(t == PAGE_VIEW).alias("v"),
        F.count_if(t == ADD_TO_CART).alias("a"),
        F.max((t == PURCHASE).cast("int")).alias("_bought_here"),
    )
    flag = F.max("_bought_here").over(Window.partitionBy("visit_id"))
    return (
        pairs.withColumn("purchasing", F.coalesce(flag, F.lit(0)) == 1)
        .where(F.col(item_col).isNotNull())
        .drop("_bought_here")
    )


def single_add_funnel(pairs: DataFrame, item_col: str) -> DataFrame:
    """Roll pairs up per item; only pairs with exactly one add are classified."""
    one_add = F.col("a") == 1
    return pairs.groupBy(item_col).agg(
        F.sum("v").cast("bigint").alias("viewed"),
        F.sum("a").cast("bigint").alias("added_to_cart"),
        F.count_if(one_add & ~F.col("purchasing")).alias("abandoned"),
        F.count_if(one_add & F.col("purchasing")).alias("purchases"),
    )


def every_add_funnel(pairs: DataFrame, item_col: str) -> DataFrame:
    """Roll pairs up per item, classifying every add by the visit's outcome."""
    return pairs.groupBy(item_col).agg(
        F.sum("v").cast("bigint").alias("viewed"),
        F.sum("a").cast("bigint").alias("added_to_cart"),
        F.sum(F.when(~F.col("purchasing"), F.col("a")).otherwise(0)).cast("bigint").alias("abandoned"),
        F.sum(F.when(F.col("purchasing"), F.col("a")).otherwise(0)).cast("bigint").alias("purchases"),
    )
