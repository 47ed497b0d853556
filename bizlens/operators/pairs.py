"""Statistics over all (earlier event, later event) pairs of an entity, without
materialising the pairs.

An entity with ``m`` rows of kind A and ``n`` of kind B has ``m * n`` pairs;
building them is quadratic in the size of the group. Both operators here are
linear: the mean gap uses per-entity sums, and the gap histogram uses running
counts over a per-entity timeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_gap_totals(a: DataFrame, b: DataFrame, key: str, day: str) -> DataFrame:
    """Number of (a, b) pairs per entity and the sum of ``b.day - a.day`` over them.

    ``sum_{i,j} (b_j - a_i) = m * sum(b) - n * sum(a)``, with ``m = |a|`` and
    ``n = |b|`` per entity. Returns ``key, pairs, gap_days``.
    """
    def per_entity(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"),
            F.sum(F.unix_date(F.col(day))).cast("bigint").alias(f"{prefix}_sum"),
        )

    joined = per_entity(a, "a").join(per_entity(b, "b"), key)
    return joined.select(
        key,
        (F.col("a_n") * F.col("b_n")).alias("pairs"),
        (F.col("a_n") * F.col("b_sum") - F.col("b_n") * F.col("a_sum")).alias("gap_days"),
    )


def pair_gap_histogram(
    a: DataFrame, b: DataFrame, key: str, day: str, edges: Sequence[int]
) -> DataFrame:
    """Count (a, b) pairs of each entity by gap ``b.day - a.day`` into bins.

    ``edges`` are increasing integers ``e_1 < ... < e_k``. Bin 0 holds gaps
    below ``e_1``, bin ``i`` gaps in ``[e_i, e_(i+1))`` and bin ``k`` gaps of at
    least ``e_k``. Returns ``bin, pairs`` for bins with at least one pair.

    For each b row and edge e, ``C(b - e)`` = number of a rows dated on or
    before ``b - e`` is a running count on the entity's timeline, where a rows
    sort before probes on the same day. Pairs with gap >= e are then
    ``sum_b C(b - e)``, and bins are differences of those sums.
    """
    k = len(edges)
    a_rows = a.select(key, F.col(day).alias("_d"), F.lit(1).alias("_is_a"), F.lit(None).cast("int").alias("_edge"))
    probes = b.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(e).alias("e")) for i, e in enumerate(edges, 1)])).alias("_p"),
        F.col(day).alias("_b"),
    ).select(
        key, F.date_sub("_b", F.col("_p.e")).alias("_d"), F.lit(0).alias("_is_a"), F.col("_p.i").alias("_edge")
    )
    timeline = a_rows.unionByName(probes)
    w = Window.partitionBy(key).orderBy(F.col("_d"), F.col("_is_a").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = timeline.withColumn("_c", F.sum("_is_a").over(w)).withColumn(
        "_m", F.sum("_is_a").over(Window.partitionBy(key))
    )
    on_probes = counted.where(F.col("_is_a") == 0)
    sums = on_probes.agg(
        F.sum(F.when(F.col("_edge") == 1, F.col("_m"))).alias("_total"),
        *[F.sum(F.when(F.col("_edge") == i, F.col("_c"))).alias(f"_s{i}") for i in range(1, k + 1)],
    )
    s = [F.coalesce(F.col(f"_s{i}"), F.lit(0)) for i in range(1, k + 1)]
    bins = [F.struct(F.lit(0).alias("bin"), (F.coalesce(F.col("_total"), F.lit(0)) - s[0]).alias("pairs"))]
    bins += [F.struct(F.lit(i).alias("bin"), (s[i - 1] - s[i]).alias("pairs")) for i in range(1, k)]
    bins += [F.struct(F.lit(k).alias("bin"), s[k - 1].alias("pairs"))]
    out = sums.select(F.explode(F.array(*bins)).alias("_b")).select("_b.bin", F.col("_b.pairs").cast("bigint").alias("pairs"))
    return out.where(F.col("pairs") > 0)
