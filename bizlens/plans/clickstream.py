"""Shop clickstream: visit metrics, product funnels and campaign attribution.

Inputs: ``web_events`` (the largest table; one row per event, visits given),
``web_users`` (cookie -> user) and ``page_hierarchy`` (a small fixed page
catalogue that Spark broadcasts by its file size). Campaigns are a fixed
catalogue in code. The kiosk cookie holds a large share of events but over
many visits, so work is keyed by visit wherever the report allows; per-user
work starts from visit-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_name, round_ratio, utc_date
from bizlens.operators import (
    deal_rows,
    every_add_funnel,
    interval_join,
    keep_extremes,
    partitions_for,
    single_add_funnel,
    top_k,
    visit_item_counts,
)
from bizlens.operators.frequent import frequent_sequences, least_rows
from bizlens.operators.markov import removal_effects
from bizlens.operators.visits import (
    campaign_at,
    cart_text,
    merge_partials,
    users_by_cookie,
    visit_partials,
    with_pages,
)
from bizlens.sources import catalogs, output_path, read_table, replace_table
from bizlens.sources.catalogs import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, PAGE_VIEW, PURCHASE

CHECKOUT_PAGE = "Checkout"
FUNNEL_METRICS = ["viewed", "added_to_cart", "purchases", "abandoned"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_users")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hierarchy")


def click_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registered users."""
    return _users(spark, data_dir).agg(F.count_distinct("user_id").cast("bigint").alias("count"))


def click_cookies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie rows per distinct user, 2 dp."""
    u = _users(spark, data_dir)
    return u.agg(round_ratio(F.count("cookie_id"), F.count_distinct("user_id"), 2).alias("cookies_per_user"))


def click_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per UTC month name, years pooled; a visit may count in two months."""
    e = _events(spark, data_dir)
    return e.groupBy(month_name(utc_date("event_time")).alias("month")).agg(
        F.count_distinct("visit_id").cast("bigint").alias("visits")
    )


def click_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type."""
    return _events(spark, data_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def click_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of visits with a purchase event, 2 dp."""
    visits = _events(spark, data_dir).groupBy("visit_id").agg(
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("_bought")
    )
    return visits.agg(
        round_ratio(F.sum("_bought"), F.count(F.lit(1)), 2, factor=100).alias("percent")
    )


def _is_checkout_view(pages: DataFrame) -> F.Column:
    return (F.col("event_type") == PAGE_VIEW) & (F.col("page_name") == CHECKOUT_PAGE)


def click_checkout_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """``round(100 * checkout views / purchase events, 2) - 100`` on event counts."""
    pages = _pages(spark, data_dir)
    e = _events(spark, data_dir).join(pages.select("page_id", "page_name"), "page_id", "left")
    agg = e.agg(
        F.count_if(_is_checkout_view(pages)).alias("_checkout"),
        F.count_if(F.col("event_type") == PURCHASE).alias("_purchase"),
    )
    pct = round_ratio("_checkout", "_purchase", 2, factor=100) - 100
    return agg.select(pct.cast("decimal(20,2)").alias("percent"))


def click_checkout_dropoff_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of checkout-viewing visits that did not purchase, 2 dp."""
    pages = _pages(spark, data_dir)
    e = _events(spark, data_dir).join(pages.select("page_id", "page_name"), "page_id", "left")
    visits = e.groupBy("visit_id").agg(
        F.max(_is_checkout_view(pages).cast("int")).alias("_checkout"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("_bought"),
    )
    checkout = F.col("_checkout") == 1
    return visits.agg(
        round_ratio(
            F.count_if(checkout & (F.col("_bought") == 0)), F.count_if(checkout), 2, factor=100
        ).alias("percent")
    )


def click_funnel_fallout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that reach each stage from arrival to purchase in order, and the share lost at each.

    Stages: 1 any event, 2 product view, 3 cart add, 4 checkout view, 5 purchase.
    A visit reaches a stage if it has events for all stages from 2 up to that one
    with rising sequence numbers, whatever lies between. Taking the earliest
    event that fits each stage finds such a row of events wherever there is one,
    and repeated events don't change it. Events are moved once, by visit.
    """
    kind = F.col("event_type")
    steps = {
        "product": (kind == PAGE_VIEW) & F.col("product_id").isNotNull(),
        "cart": kind == ADD_TO_CART,
        "checkout": (kind == PAGE_VIEW) & F.col("page_name").eqNullSafe(CHECKOUT_PAGE),
        "purchase": kind == PURCHASE,
    }
    events = _events(spark, data_dir)
    flagged = with_pages(events, _pages(spark, data_dir)).select("visit_id", "sequence_number", *[c.alias(n) for n, c in steps.items()])
    path = flagged.repartition(partitions_for(events), "visit_id").withColumn("reached", F.lit(-(2**31)))
    visit = Window.partitionBy("visit_id")
    stages = []
    for stage, name in enumerate(steps, 2):
        path = path.withColumn("reached", F.min(F.when(F.col(name) & (F.col("sequence_number") > F.col("reached")), F.col("sequence_number"))).over(visit))
        path = path.withColumn(f"stage_{stage}", F.col("reached").isNotNull())
        stages.append(f"stage_{stage}")
    visits = path.groupBy("visit_id").agg(*[F.max(s).alias(s) for s in stages])
    counts = visits.agg(F.array(F.count(F.lit(1)), *[F.count_if(s) for s in stages]).alias("counts"))
    by_stage = counts.select(F.posexplode("counts").alias("place", "visits"), "counts")
    before = F.when(F.col("place") > 0, F.get("counts", F.col("place") - 1))
    return by_stage.select(
        (F.col("place") + 1).alias("stage"), "visits", round_ratio(before - F.col("visits"), before, 2, factor=100).alias("fallout_pct")
    )


def click_top_pages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` pages reached in the most distinct visits (unknown pages form a NULL group)."""
    e = _events(spark, data_dir).join(_pages(spark, data_dir).select("page_id", "page_name"), "page_id", "left")
    views = e.groupBy("page_name").agg(F.count_distinct("visit_id").cast("bigint").alias("views"))
    return top_k(views, [F.col("views").desc(), F.col("page_name").asc_nulls_last()], k)


def click_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and cart adds per product category."""
    pages = _pages(spark, data_dir).where(F.col("product_category").isNotNull())
    e = _events(spark, data_dir).join(pages.select("page_id", "product_category"), "page_id")
    t = F.col("event_type")
    return e.groupBy("product_category").agg(
        F.count_if(t == PAGE_VIEW).alias("page_view"), F.count_if(t == ADD_TO_CART).alias("cart_adds")
    )


def click_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the most events of any known type on their pages."""
    pages = _pages(spark, data_dir).where(F.col("product_id").isNotNull())
    e = _events(spark, data_dir).where(F.col("event_type").between(1, 5)).join(pages, "page_id")
    counts = e.groupBy("product_id", "page_name", "product_category").agg(
        F.count(F.lit(1)).alias("purchases")
    )
    return top_k(counts, [F.col("purchases").desc(), F.col("product_id").asc()], k)


def _product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir).select("page_id", "product_id")
    e = _events(spark, data_dir).join(pages, "page_id", "left")
    return visit_item_counts(e.select("visit_id", "event_type", "product_id"), "product_id")


def _with_product_names(spark: SparkSession, data_dir: str, funnel: DataFrame) -> DataFrame:
    names = _pages(spark, data_dir).where(F.col("product_id").isNotNull()).select(
        F.col("page_name").alias("product_name"), "product_id"
    )
    return funnel.join(names, "product_id").select(
        "product_name", "product_id", "viewed", "added_to_cart", "abandoned", "purchases"
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, adds, and pairs with exactly one add split by the visit's outcome."""
    pairs = _product_pairs(spark, data_dir)
    return _with_product_names(spark, data_dir, single_add_funnel(pairs, "product_id"))


def click_product_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product funnel by the legacy definition, written as a table.

    A (visit, product) pair with two or more adds counts as neither
    abandoned nor purchased; see ``click_product_funnel_fixed``.
    """
    path = output_path(spark, "click_product_funnel", out_dir)
    return replace_table(product_funnel(spark, data_dir), path)


def click_product_funnel_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product funnel classifying every cart add, so adds = abandoned + purchases."""
    pairs = _product_pairs(spark, data_dir)
    return _with_product_names(spark, data_dir, every_add_funnel(pairs, "product_id"))


def click_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel keyed by (visit, category); not a roll-up of the product funnel."""
    pages = _pages(spark, data_dir).select("page_id", "product_category")
    e = _events(spark, data_dir).join(pages, "page_id", "left")
    pairs = visit_item_counts(e.select("visit_id", "event_type", "product_category"), "product_category")
    f = single_add_funnel(pairs, "product_category")
    return f.select("product_category", "viewed", "added_to_cart", "abandoned", "purchases")


def click_funnel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each funnel measure, every product with its highest value (ties kept)."""
    f = product_funnel(spark, data_dir)
    long = f.unpivot(["product_name"], FUNNEL_METRICS, "metric", "value")
    long = long.select("metric", "product_name", F.col("value").cast("bigint"))
    return keep_extremes(long, ["metric"], "value", largest=True).select("metric", "product_name", "value")


def click_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: ``round(100 * purchases / views, 2)``."""
    f = product_funnel(spark, data_dir)
    return f.select(
        "product_name", round_ratio("purchases", "viewed", 2, factor=100).alias("view_purchase_ratio_pct")
    )


def _mean_ratio(f: DataFrame, num: str, den: str, name: str) -> DataFrame:
    r = F.col(num).cast("decimal(20,0)") * 100 / F.col(den).cast("decimal(20,0)")
    return f.where(F.col(den) > 0).agg(F.round(F.avg(r), 2).cast("decimal(20,2)").alias(name))


def click_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over products of ``100 * adds / views``, 2 dp."""
    return _mean_ratio(product_funnel(spark, data_dir), "added_to_cart", "viewed", "avg_view_cart_pct")


def click_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over products of ``100 * purchases / adds``, 2 dp."""
    return _mean_ratio(product_funnel(spark, data_dir), "purchases", "added_to_cart", "avg_cart_to_purchase")


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, visit, campaign matched per event), by the legacy definition.

    Each event is matched to every campaign whose interval contains it, so a
    visit crossing a campaign bound splits into two rows and overlapping
    campaigns duplicate events; ``purchases`` counts purchase events.

    Carts are collected in partitions whose size doesn't grow with the table. Cookies are
    mapped to users on visit-level rows.
    """
    events = _events(spark, data_dir)
    partitions = partitions_for(events)
    e = with_pages(events.repartition(partitions, "visit_id", "cookie_id"), _pages(spark, data_dir))
    camps = catalogs.campaigns(spark).select("campaign_name", "start_date", "end_date")
    matched = interval_join(e, F.broadcast(camps), "event_time", "start_date", "end_date", "left")
    partial = visit_partials(matched, ["visit_id", "cookie_id", "campaign_name"])
    joined = partial.join(users_by_cookie(_users(spark, data_dir)), "cookie_id")
    merged = merge_partials(joined.repartition(partitions, "user_id", "visit_id"), ["user_id", "visit_id", "campaign_name"])
    return merged.select(
        "user_id", "visit_id", "visit_start_time", "page_views", "cart_adds", "purchases",
        "campaign_name", "impression", "click", cart_text().alias("cart_products"),
    )


def click_visit_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-event campaign visit summary, written as a table."""
    path = output_path(spark, "click_visit_summary", out_dir)
    return replace_table(visit_summary(spark, data_dir), path)


def summarise_visits(events: DataFrame, pages: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (user, visit): re-sent events count once; campaign by visit start.

    Events are partitioned by visit once; removing identical rows and the
    per-visit aggregate both reuse that partitioning, so raw events cross the
    network a single time. Cookies are mapped to users on visit-level rows.
    """
    deduped = deal_rows(events, "visit_id").dropDuplicates()
    partial = visit_partials(with_pages(deduped, pages), ["visit_id", "cookie_id"])
    joined = partial.join(users_by_cookie(users), "cookie_id")
    merged = merge_partials(joined, ["user_id", "visit_id"])
    return merged.select(
        "user_id", "visit_id", "visit_start_time", "page_views", "cart_adds",
        (F.col("purchases") > 0).cast("int").alias("purchase"),
        campaign_at("visit_start_time").alias("campaign_name"),
        "impression", "click", cart_text().alias("cart_products"),
    )


def visit_summary_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_visits(_events(spark, data_dir), _pages(spark, data_dir), _users(spark, data_dir))


def click_visit_summary_fixed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per user visit attributed to the campaign running at its start, written as a table."""
    path = output_path(spark, "click_visit_summary_fixed", out_dir)
    return replace_table(visit_summary_fixed(spark, data_dir), path)


def click_impression_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with an ad impression during a campaign (per-event matching)."""
    seen = _events(spark, data_dir).where(F.col("event_type") == AD_IMPRESSION).select("cookie_id", "event_time")
    camps = catalogs.campaigns(spark).select("start_date", "end_date")
    during = interval_join(seen, F.broadcast(camps), "event_time", "start_date", "end_date", "inner")
    hit = during.select("cookie_id").distinct().join(users_by_cookie(_users(spark, data_dir)), "cookie_id")
    return hit.agg(F.count_distinct("user_id").cast("bigint").alias("received_impressions"))


def click_campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, how often visits buy after an ad click, after only seeing an ad, and after neither.

    A visit belongs to the campaign running when it started. Uplifts are
    differences of the unrounded rates, in percentage points.
    """
    visits = visit_summary_fixed(spark, data_dir).where(F.col("campaign_name").isNotNull())
    clicked, shown = F.col("click") > 0, F.col("impression") > 0
    groups = {"clicked": clicked, "seen": ~clicked & shown, "unseen": ~clicked & ~shown}
    counts = [F.count_if(c).alias(f"{g}_visits") for g, c in groups.items()]
    bought = [F.count_if(c & (F.col("purchase") == 1)).alias(f"_{g}") for g, c in groups.items()]
    per = visits.groupBy("campaign_name").agg(*counts, *bought)

    def uplift(other: str) -> Column:
        n, m = F.col("clicked_visits").cast("decimal(19,0)"), F.col(f"{other}_visits").cast("decimal(19,0)")
        return round_ratio(F.col("_clicked") * m - F.col(f"_{other}") * n, n * m, 2, factor=100)

    return per.select(
        "campaign_name",
        *[f"{g}_visits" for g in groups],
        *[round_ratio(f"_{g}", f"{g}_visits", 2, factor=100).alias(f"{g}_rate_pct") for g in groups],
        uplift("seen").alias("uplift_vs_seen"),
        uplift("unseen").alias("uplift_vs_unseen"),
    )


def click_campaign_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, visits of users who saw an impression against those who did not.

    Visits are first reduced to one row per (user, campaign) with sums, so
    the comparison needs no join back to visits and a user with many visits
    (the kiosk) is combined map-side.
    """
    s = visit_summary_fixed(spark, data_dir).where(F.col("campaign_name").isNotNull())
    per_user = s.groupBy("campaign_name", "user_id").agg(
        (F.max("impression") > 0).alias("exposed"),
        F.count(F.lit(1)).alias("_visits"),
        F.sum("page_views").alias("_views"),
        F.sum("cart_adds").alias("_adds"),
        F.sum("purchase").alias("_bought"),
    )
    per = per_user.groupBy("campaign_name", "exposed").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_visits").cast("bigint").alias("visits"),
        F.sum("_views").alias("_views"),
        F.sum("_adds").alias("_adds"),
        F.sum("_bought").alias("_bought"),
    )
    return per.select(
        "campaign_name", "exposed", "users", "visits",
        round_ratio("_views", "visits", 2).alias("avg_page_views"),
        round_ratio("_adds", "visits", 2).alias("avg_cart_adds"),
        round_ratio("_bought", "visits", 2, factor=100).alias("purchase_rate_pct"),
    )


def click_monthly_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct cookies and visits per UTC calendar month."""
    e = _events(spark, data_dir)
    return e.groupBy(F.trunc(utc_date("event_time"), "month").alias("month")).agg(
        F.approx_count_distinct("cookie_id", rsd).cast("double").alias("cookies"),
        F.approx_count_distinct("visit_id", rsd).cast("double").alias("visits"),
    )


def click_monthly_visits_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per UTC calendar month (years kept apart)."""
    e = _events(spark, data_dir)
    return e.groupBy(F.trunc(utc_date("event_time"), "month").alias("month")).agg(
        F.count_distinct("visit_id").cast("bigint").alias("visits")
    )


def click_top_pages_fixed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` pages with the most page-view events, by name."""
    pages = _pages(spark, data_dir).select("page_id", "page_name")
    e = _events(spark, data_dir).where(F.col("event_type") == PAGE_VIEW).join(pages, "page_id")
    views = e.groupBy("page_name").agg(F.count(F.lit(1)).alias("views"))
    return top_k(views, [F.col("views").desc(), F.col("page_name").asc()], k)


def click_top_products_fixed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the most cart adds in purchasing visits (the funnel's purchases)."""
    funnel = click_product_funnel_fixed(spark, data_dir)
    return top_k(funnel.select("product_id", "product_name", "purchases"),
                 [F.col("purchases").desc(), F.col("product_id").asc()], k)


def click_category_funnel_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category funnel classifying every cart add, so adds = abandoned + purchases."""
    pages = _pages(spark, data_dir).select("page_id", "product_category")
    e = _events(spark, data_dir).join(pages, "page_id", "left")
    pairs = visit_item_counts(e.select("visit_id", "event_type", "product_category"), "product_category")
    f = every_add_funnel(pairs, "product_category")
    return f.select("product_category", "viewed", "added_to_cart", "abandoned", "purchases")


def click_touchpoint_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages and ads lead to purchases: the share of purchases lost if visitors left at each of them.

    A visit's path lists the pages it viewed and the ads it saw or clicked, in order, up to
    its first purchase. Moves between them are counted over all visits; the counts, as many as
    pages have neighbours, make a Markov chain that is solved once.
    """
    kind, number, bought_at = F.col("event_type"), F.col("sequence_number"), F.col("bought_at")
    touchpoint = F.when(kind == PAGE_VIEW, F.col("page_name")).when(kind == AD_IMPRESSION, "ad impression").when(kind == AD_CLICK, "ad click")
    events = with_pages(deal_rows(_events(spark, data_dir), "visit_id"), _pages(spark, data_dir))
    visits = events.groupBy("visit_id").agg(
        F.min(F.when(kind == PURCHASE, number)).alias("bought_at"),
        F.collect_set(F.when(touchpoint.isNotNull(), F.struct(number.alias("number"), touchpoint.alias("touchpoint")))).alias("steps"),
    )
    on_path = F.filter("steps", lambda step: bought_at.isNull() | (step["number"] < bought_at))
    paths = visits.select(bought_at.isNotNull().alias("bought"), F.sort_array(on_path)["touchpoint"].alias("path"))
    # A path's moves lead from the start (null) over its touchpoints to its ending (null).
    outside = F.array(F.lit(None).cast("string"))
    ends = paths.select("bought", "path", F.concat(outside, "path").alias("source"), F.concat("path", outside).alias("target"))
    moves = F.transform(F.arrays_zip("source", "target"), lambda m: F.struct(m["source"].alias("source"), m["target"].alias("target"), (F.col("bought") & m["target"].isNull()).alias("good")))
    # Rows in which ``good`` is null count the visits of a touchpoint.
    seen = F.transform(F.array_distinct("path"), lambda t: F.struct(t.alias("source"), F.lit(None).cast("string").alias("target"), F.lit(None).cast("boolean").alias("good")))
    counts = ends.select(F.explode(F.concat(moves, seen)).alias("m")).groupBy("m.source", "m.target", "m.good").count().collect()
    effects = removal_effects([tuple(r) for r in counts if r["good"] is not None])
    found = [(r["source"], r["count"], effects[r["source"]]) for r in counts if r["good"] is None]
    return spark.createDataFrame(found, "touchpoint string, visits bigint, removal_effect double")


def click_frequent_paths(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more pages that at least ``min_share`` of all visits view in that order.

    Other views may lie between. Each visit counts once for a path.
    """
    events = _events(spark, data_dir)
    views = deal_rows(events.where(F.col("event_type") == PAGE_VIEW), "visit_id").join(_pages(spark, data_dir).select("page_id", "page_name"), "page_id")
    steps = views.groupBy("visit_id", "sequence_number").agg(F.collect_set("page_name").alias("names"))
    visits = steps.groupBy("visit_id").agg(F.sort_array(F.collect_list(F.struct("sequence_number", "names")))["names"].alias("steps"))
    least = least_rows(min_share, events.select("visit_id").distinct().count())
    paths = frequent_sequences(visits, "steps", least).where(F.size("path") > 1)
    return paths.select(F.array_join("path", " > ").alias("path"), F.size("path").alias("pages"), F.col("freq").alias("visits"))
