"""Comparing the members of a group with each other, whatever the group's size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import saved


def pair_cells(df: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Deal each group of ``keys`` into cells in which its members meet.

    A group of up to ``limit`` rows is one cell. A larger one is split by a
    hash of ``member`` into parts of about ``limit`` rows, with a cell for each
    two parts, so no task holds more than about twice ``limit`` rows of a group.
    Adds ``part`` (the row's own) and ``cell_a`` <= ``cell_b`` (the parts that
    meet). Within a cell, rows of part ``cell_a`` are to be compared with rows
    of part ``cell_b`` only; then any two rows of a group meet exactly once.
    Rows are repartitioned and sorted by group and cell. The list of large groups
    is saved first: Spark then knows its size before it plans the join, and
    doesn't shuffle all rows to meet a list that fits a broadcast.
    """
    large = saved(
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > limit)
        .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("parts")),
        "large",
    )
    dealt = (
        df.join(large, keys, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell_a", F.least("part", "other"))
        .withColumn("cell_b", F.greatest("part", "other"))
        .drop("parts", "other")
    )
    order = [*keys, "cell_a", "cell_b"]
    return dealt.repartition(*order).sortWithinPartitions(*order)


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 100_000
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted Arrow batches so that no group of ``keys`` is cut.

    Yields tables of about ``rows`` rows (more where one group is larger) with
    the group number of every row, counted from zero.
    """
    held: list[pa.RecordBatch] = []
    count = 0

    def numbers(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), dtype=np.int64)
        for key in keys:
            column = table.column(key)
            change[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(table) - 1)).to_numpy()
        return np.cumsum(change)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        group = numbers(table)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield table.slice(0, cut), group[:cut]
        rest = table.slice(cut).combine_chunks()
        held, count = rest.to_batches(), len(rest) if cut else 0
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, numbers(table)


class Forest:
    """Sets of row numbers merged by links; each set is named by its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets of ``a[i]`` and ``b[i]`` for every i."""
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(shorter := self.root[self.root], self.root):
                self.root = shorter
