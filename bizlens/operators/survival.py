"""Survival curves of stays of which some are still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(stays: DataFrame, days: Column, ended: Column) -> DataFrame:
    """Kaplan-Meier estimate: one row per number of days at which a stay ended.

    ``days`` is a stay's length so far, ``ended`` whether it is over. Returns ``days``,
    ``at_risk`` (stays of at least that length), ``churned`` (those that ended at it) and
    ``survival``, the running product of 1 - churned / at_risk. The windows hold one row per
    length, as many as the calendar has days.
    """
    lengths = stays.groupBy(days.cast("int").alias("days")).agg(F.count(F.lit(1)).alias("stays"), F.count_if(ended).alias("churned"))
    at_risk = F.sum("stays").over(Window.orderBy(F.desc("days")))
    left = F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.orderBy("days"))
    return lengths.withColumn("at_risk", at_risk).where("churned > 0").select("days", "at_risk", "churned", left.alias("survival"))
