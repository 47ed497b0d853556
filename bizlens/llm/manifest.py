"""A Merkle manifest of a dataset: every row gets a proof that leads to one root hash.

Rows are leaves, ordered by id within their group. Each run of ``fanout`` nodes
has a parent, up to one node per group; the groups' nodes are joined in the same
way into the root. A row's proof holds its siblings on every level, so the row
can be checked against the root without any other row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.order import numbered
from bizlens.llm.storage import saved

PROOF = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """SHA-256 as lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Hash of a row's columns; each counts as its length in bytes, a colon and its value, a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf's hash and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda below, level: digest(F.concat(level["left"], below, level["right"])))


def proof_text(proof: str | Column = "proof") -> Column:
    """All hashes of a proof as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The tree's levels from the leaves up.

    ``leaves`` has ``group``, ``position``, ``width`` (nodes of the group on this
    level) and ``digest``. Parents keep their children's hashes in the columns
    ``slot0``, ``slot1`` and so on; a group's last node has width 1.
    """
    levels, widest = [leaves], leaves.agg(F.max("width")).first()[0] or 0
    slot = F.pmod("position", F.lit(fanout))
    while widest > 1:
        parents = (
            levels[-1]
            .where("width > 1")
            .groupBy("group", F.floor(F.col("position") / fanout).alias("position"), F.ceil(F.col("width") / fanout).alias("width"))
            .agg(*(F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)))
        )
        joined = F.concat_ws("", *(f"slot{i}" for i in range(fanout)))
        levels.append(saved(parents.withColumn("digest", digest(joined)), "level"))
        widest = -(-widest // fanout)
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the columns of their group's row in ``tops``; at each step down, ``proof`` gains the siblings.

    A node's siblings are its parent's slot columns without its own.
    """
    own = F.pmod("position", F.lit(fanout)).cast("int")
    siblings = F.struct(
        F.array_join(F.slice("family", 1, own), "").alias("left"),
        F.array_join(F.slice("family", own + 2, fanout), "").alias("right"),
    )
    carried = [c for c in tops.columns if c not in ("group", "proof")]
    known = None
    for level in reversed(levels):
        nodes = level.where("width = 1").join(tops, "group")
        if known is not None:
            families = known.select(
                "group", F.col("position").alias("parent"), F.array(*(f"slot{i}" for i in range(fanout))).alias("family"),
                *carried, F.col("proof").alias("upper"),
            )
            below = level.where("width > 1").withColumn("parent", F.floor(F.col("position") / fanout)).join(families, ["group", "parent"])
            nodes = nodes.unionByName(below.select(*level.columns, *carried, F.concat(F.array(siblings), "upper").alias("proof")))
        known = nodes
    return known


def with_proofs(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "source",
    fanout: int = 3,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The manifest of ``docs``: one row per input row.

    Returns ``doc_id``, the columns of ``carry`` (computed from the input row), ``leaf``
    (the hash of ``columns``), ``subroot`` (of its group), ``root`` and ``proof``, the
    hashes beside its path on each level. Groups stand in the order of their
    names' bytes, a null group first, as do null ids; rows with equal ids stand by their
    leaf hash. A group of one row has its leaf as ``subroot``; a single group's is the
    ``root``. An empty table gives no rows.
    """
    carried = F.struct(F.col(id_col).alias("doc_id"), *((carry or {})[c].alias(c) for c in carry or {})).alias("carried")
    name = F.col(group_col).cast("string")
    rows = docs.select(
        F.coalesce(F.concat(F.lit(":"), name), F.lit("")).alias("group"), F.col(id_col).alias("id"), row_digest(*columns).alias("digest"), carried
    )
    leaves = numbered(rows, "group", ["id", "digest"]).drop("id")
    widths = saved(leaves.groupBy("group").agg(F.count("*").alias("width")), "widths")
    levels = _levels(saved(leaves.join(widths, "group"), "leaves"), fanout)
    subroots = levels[0].where("width = 1").select("group", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("width = 1").select("group", "digest"))
    groups = numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("member"), "digest"), "group", ["member"])
    groups = _levels(groups.withColumn("width", F.lit(groups.count())), fanout)
    root = groups[-1].where("width = 1").select("group", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _proofs(groups, root, fanout).select(F.col("member").alias("group"), F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(levels, saved(tops, "groups"), fanout).select(
        "carried.*", F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
