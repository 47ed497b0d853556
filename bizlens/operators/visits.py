"""Per-visit summaries of a clickstream.

A summary row carries the visit's first event time, counts per event type
and the products added to the cart in sequence order. Summaries are built in
two steps so that both batch and streaming jobs can share them:

1. ``visit_partials`` aggregates events to (visit, cookie[, extra keys]),
   keeping the cart as an array of (sequence_number, page_name) structs so
   that partial summaries can be merged later without losing order;
2. ``merge_partials`` combines partial rows for the same key (cookies mapped
   to users, or micro-batches of a stream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.sources.catalogs import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, CAMPAIGNS, PAGE_VIEW, PURCHASE

COUNTS = {
    "page_views": PAGE_VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
    "impression": AD_IMPRESSION,
    "click": AD_CLICK,
}
CART_TYPE = "array<struct<sequence_number:int,page_name:string>>"


def with_pages(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach page name and product id (NULL for unknown pages) to each event."""
    return events.join(pages.select("page_id", "page_name", "product_id"), "page_id", "left")


def visit_partials(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial summary per ``keys`` from events carrying page name and product id."""
    t = F.col("event_type")
    on_product_cart = (t == ADD_TO_CART) & F.col("product_id").isNotNull()
    cart_item = F.struct(F.col("sequence_number"), F.col("page_name"))
    return events.groupBy(*keys).agg(
        F.min("event_time").alias("visit_start_time"),
        *[F.count_if(t == code).alias(name) for name, code in COUNTS.items()],
        F.collect_list(F.when(on_product_cart, cart_item)).cast(CART_TYPE).alias("cart"),
    )


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial summaries that share ``keys``."""
    return partials.groupBy(*keys).agg(
        F.min("visit_start_time").alias("visit_start_time"),
        *[F.sum(name).cast("bigint").alias(name) for name in COUNTS],
        F.flatten(F.collect_list("cart")).alias("cart"),
    )


def cart_text(cart: Column | str = "cart") -> Column:
    """Page names of the cart in sequence order joined by ', '; NULL for an empty cart."""
    c = F.col(cart) if isinstance(cart, str) else cart
    names = F.transform(F.array_sort(c), lambda item: item["page_name"])
    return F.when(F.size(c) > 0, F.array_join(names, ", "))


def campaign_at(ts: Column | str) -> Column:
    """Name of the campaign whose closed interval contains ``ts``; lowest id wins overlaps."""
    t = F.col(ts) if isinstance(ts, str) else ts
    out = None
    for cid, name, _lo_p, _hi_p, start, end in sorted(CAMPAIGNS):
        inside = (t >= F.lit(start)) & (t <= F.lit(end))
        out = F.when(inside, name) if out is None else out.when(inside, name)
    return out


def users_by_cookie(users: DataFrame) -> DataFrame:
    """One user per cookie (re-sent user rows are copies)."""
    return users.select("cookie_id", "user_id").distinct()
