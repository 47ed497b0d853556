"""Allow and block rules for URLs, matched by one sorted sweep."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STOP = "\x01"
SAMPLE_PER_RANGE = 50
MOST_RANGES = 512


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str | Column) -> Column:
    """A host's labels from the last to the first, each closed by a mark.

    A domain's key is then a prefix of its subdomains' keys, and in sorted order
    they follow it without a gap.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), STOP), F.lit(STOP))


def _range_of(cuts: list[tuple[str, int]]):
    """A function that gives the number of ``cuts`` (ascending) at or below a place (key, spread).

    Looks among every n-th cut first and then at the n cuts that follow it.
    """

    def place(key: Column, spread: Column) -> Column:
        if not cuts:
            return F.lit(0)
        here = F.struct(key.alias("key"), spread.cast("long").alias("spread"))
        coarse = F.size(F.filter(F.array(*literals[::step]), lambda c: c <= here))
        start = F.greatest(coarse - 1, F.lit(0)) * step
        return start + F.size(F.filter(F.slice(F.array(*literals), start + 1, F.lit(step)), lambda c: c <= here))

    step = max(1, round(len(cuts) ** 0.5))
    literals = [F.struct(F.lit(k).alias("key"), F.lit(s).cast("long").alias("spread")) for k, s in cuts]
    return place


def _sweep(default: str):
    """Goes through rules and pages in key order with a stack of the rules whose domain is still open."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, stack = None, []
        for batch in batches:
            rows = []
            for part, key, is_page, host, path, row, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    at, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_page:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, []))
                    stack[-1][2].append((path, verdict))
                    continue
                rule = None
                for _, domain, paths in reversed(stack):
                    fits = [r for r in paths if path.startswith(r[0])]
                    if fits and (host == domain or host.endswith("." + domain)):
                        prefix, verdict = max(fits, key=lambda r: (len(r[0]), r[1]))
                        rule = domain + prefix
                        break
                rows.append((row, host, path, rule, verdict if rule else default))
            if rows:
                kinds = [pa.int64(), *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page_id", "host", "path", "rule", "verdict"]
                )

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rule that decides on each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Of several the one with
    the longest host wins, then the longest path; equal rules with different
    verdicts go by the later verdict in the alphabet. Returns one row per page:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (then ``default``). Rules with a null are ignored; a null URL has no host.

    Sort-merge range join: pages and rules are dealt by ranges of the host key
    and sorted; a rule goes to each range that its domain's interval touches. A
    sample of the pages, a few for each of at most ``MOST_RANGES``, gives the bounds, and a
    host with very many pages is cut into several ranges by the pages' hashes. On larger
    clusters each range's pages are dealt further by hash, with a copy of its rules for each part.
    """
    spark = pages.sparkSession
    wanted = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(wanted, MOST_RANGES)
    copies = -(-wanted // ranges)
    keyed = (
        pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"))
        .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
        .withColumn("key", host_key("host"))
        .withColumn("spread", F.xxhash64("page_id", "path"))
    )
    sample = sorted((r["key"], r["spread"]) for r in keyed.select("key", "spread").orderBy("spread").limit(ranges * SAMPLE_PER_RANGE).collect())
    cuts = sorted(set(sample[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]))
    place = _range_of(cuts)
    stated = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .select("host", "path", "verdict")
        .withColumn("key", host_key("host"))
    )
    low, high = F.lit(-(2**63)), F.lit(2**63 - 1)
    stated = stated.withColumn(
        "part", F.explode(F.sequence(place(F.col("key"), low), place(F.concat("key", F.lit("\U0010ffff")), high)))
    ).withColumn("part", F.explode(F.sequence(F.col("part") * copies, F.col("part") * copies + (copies - 1))))
    columns = ["part", "key", "is_page", "host", "path", "page_id", "verdict"]
    both = (
        keyed.withColumns({"part": place(F.col("key"), F.col("spread")) * copies + F.pmod(F.xxhash64("spread"), F.lit(copies)).cast("int"), "is_page": F.lit(True), "verdict": F.lit(None).cast("string")})
        .select(columns)
        .unionByName(stated.withColumns({"is_page": F.lit(False), "page_id": F.lit(None).cast("long")}).select(columns))
    )
    return (
        both.repartition("part")
        .sortWithinPartitions("part", "key", "is_page")
        .mapInArrow(_sweep(default), "page_id long, host string, path string, rule string, verdict string")
    )
