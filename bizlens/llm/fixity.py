"""WARC archives: writing and reading records, and comparing replicas by hash trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import saved

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.0\r\n"


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One WARC resource record per page as ``record``, without the mark that ends it.

    Null fields count as empty. Keeps the id as ``page_id``.
    """
    url, body = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (url_col, body_col))
    number = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return pages.select(
        F.col(id_col).alias("page_id"),
        F.concat(
            F.lit(VERSION + "WARC-Type: resource\r\nWARC-Target-URI: "), url,
            F.lit("\r\nWARC-Record-ID: <urn:page:"), number,
            F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
            F.lit(RECORD_END), body,
        ).alias("record"),
    )


def write_warc(records: DataFrame, path: str, folders: list[str], compression: str = "gzip") -> None:
    """Write ``record`` to WARC files under ``path``, with a folder level for each column of ``folders``.

    Gzip works at its fastest level, which takes a quarter of the default's time for files an eighth larger.
    """
    writer = records.select("record", *folders).write.partitionBy(*folders).option("compression", compression)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.option("lineSep", RECORD_END).text(path)


def read_warc(spark, path: str) -> DataFrame:
    """Records of all WARC files below ``path``: ``file`` (path below ``path``), ``offset``, ``bytes`` and ``sha256``.

    Files that are not compressed are read in splits, so a large one is the work
    of many tasks; offsets in a compressed file are those of its content. A split
    starts behind the first end mark in it, and offsets are sums of the lengths
    before. Damage to an end mark joins two records or parts one; offsets of the
    records behind it stay right.
    """
    end = RECORD_END + VERSION
    found = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", end).text(path)
        .select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
        .select(
            F.substring_index("file_path", f"/{path.rstrip('/').rpartition('/')[2]}/", -1).alias("file"), "split", "row",
            (F.octet_length("value") + len(end)).cast("long").alias("bytes"), F.sha2(F.col("value").cast("binary"), 256).alias("sha256"),
        )
    )
    found = saved(found, "records")
    before = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum("bytes").alias("total"))
    splits = splits.select("file", "split", F.coalesce(F.sum("total").over(before("file", by="split")), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("bytes").over(before("file", "split", by="row")), F.lit(0))
    return (
        found.withColumn("inside", inside)
        .join(splits, ["file", "split"])
        .withColumn("offset", F.greatest(F.col("start") + F.col("inside") - len(VERSION), F.lit(0)))
        .select("file", "offset", "bytes", "sha256")
    )


#: Key columns of the tree's levels from the root to the records; each level's nodes are keyed by all columns up to its own.
LEVELS = ["archive", "group", "file", "megabyte", "offset"]


def hash_trees(records: DataFrame) -> list[DataFrame]:
    """The levels of one Merkle tree for each ``side``, the root's first.

    ``records`` has ``side``, ``file``, ``offset``, ``bytes`` and ``sha256``. Records are
    joined into the megabyte of their file in which they begin, these into files,
    and files into 4,096 groups by a hash of their name. A node's hash covers its
    children's places and hashes in order. Only a group's children grow with the
    archive, one for each 4,096 files.
    """
    name = F.xxhash64("file")
    level = records.select(
        "side", F.lit(0).alias("archive"), F.pmod(name, F.lit(4096)).alias("group"), "file",
        F.shiftright("offset", 20).alias("megabyte"), "offset", "bytes", "sha256",
    )
    levels = [level]
    for depth in range(len(LEVELS) - 1, 0, -1):
        children = F.sort_array(F.collect_list(F.struct(F.col(LEVELS[depth]).cast("string").alias("place"), "sha256")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["sha256"])), "\n")
        level = level.groupBy("side", *LEVELS[:depth]).agg(F.sum("bytes").alias("bytes"), F.sha2(joined.cast("binary"), 256).alias("sha256"))
        level = saved(level, "tree")
        levels.insert(0, level)
    return levels


def _without_partner(records: DataFrame) -> DataFrame:
    """Records of one ``side`` only, those that stand at the same place paired.

    Within a file, the n-th record with some content on one side is the partner of the
    n-th with that content on the other, wherever it lies. What is left
    lies between the same partners on both sides if it is the same record changed.
    """
    copy = F.row_number().over(Window.partitionBy("file", "side", "sha256").orderBy("offset"))
    records = records.withColumn("copy", copy)
    known = F.count("*").over(Window.partitionBy("file", "sha256", "copy")) == 2
    in_order = Window.partitionBy("file", "side").orderBy("offset")
    after = F.sum(F.when(F.col("known"), 1).otherwise(0)).over(in_order)
    alone = records.withColumn("known", known).withColumn("after", after).where("NOT known")
    alone = alone.withColumn("place", F.row_number().over(Window.partitionBy("file", "side", "after").orderBy("offset")))
    of = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{column}")
    both = alone.groupBy("file", "after", "place").agg(*(of(c, s) for c in ("offset", "bytes", "sha256") for s in ("left", "right")))
    return both.select(
        "file", F.coalesce("left_offset", "right_offset").alias("offset"), "left_bytes", "right_bytes", "left_sha256", "right_sha256"
    )


def find_damage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Both have ``file``, ``offset``, ``bytes`` and ``sha256``, as ``read_warc``
    gives them. The replicas' trees are compared from the root; from each level
    only the children of nodes that differ are looked at. Records there are matched by
    content, so one that was cut, lengthened, lost or added doesn't make those behind it
    count, nor does one that only moved. Returns one row for each damaged record: ``file``,
    ``offset`` (on the left if it is there), ``left_bytes``, ``right_bytes``, ``left_sha256`` and
    ``right_sha256``; the fields of a replica without the record are null.
    Equal replicas, empty ones too, give no rows. The records of a differing
    file are sorted by one task.
    """
    differing = None
    sides = left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))
    for depth, nodes in enumerate(hash_trees(sides), 1):
        keys = LEVELS[:depth]
        if differing is not None:
            nodes = nodes.join(differing, keys[:-1], "left_semi")
        if depth < len(LEVELS):
            hashes = nodes.groupBy(*keys).agg(*(F.max(F.when(F.col("side") == s, F.col("sha256"))).alias(s) for s in ("left", "right")))
            differing = saved(hashes.where("NOT left <=> right").select(*keys), "differing")
    return _without_partner(nodes)
