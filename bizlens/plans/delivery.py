"""Pizza delivery: cleaning free-text order records, then order and courier metrics.

Inputs: ``pizza_orders`` (one row per pizza; an order has several),
``runner_orders`` (one row per order, free-text measures) and the small
catalogues ``pizza_names``, ``pizza_recipes`` and ``pizza_toppings``. Missing values are
spelled NULL, '' or 'null'. An order is *delivered* when its cancellation is
one of those three.

Both tables grow with the business and are joined on ``order_id`` with a
shuffle join; order-level measures are reduced to one row per order before
any join so that large orders and the corporate account do not widen the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (
    id_list,
    is_blank_or_null,
    leading_decimal,
    leading_integer,
    minute_field,
    ntz_from_text,
    null_text_to_empty,
    round_ratio,
    seconds_between,
    strip_charset,
    weekday_short,
)
from bizlens.operators import top_k
from bizlens.sources import catalogs, output_path, publish_table, read_table, replace_table

# Characters stripped from both ends of a distance ('23.4km' -> '23.4').
DISTANCE_STRIP = "%km"
# Micro-units used to keep decimal distances exact in integer ratios.
MICRO = 1_000_000


def delivered(cancellation: Column | str = "cancellation") -> Column:
    return is_blank_or_null(cancellation)


def clean_orders(orders: DataFrame) -> DataFrame:
    """'null' -> '' in both modifier lists; SQL NULL -> '' in ``extras`` only."""
    return orders.select(
        "order_id", "customer_id", "pizza_id",
        null_text_to_empty("exclusions").alias("exclusions"),
        null_text_to_empty("extras", null_too=True).alias("extras"),
        "order_time",
    )


def clean_runs(runs: DataFrame) -> DataFrame:
    """'null' -> ''; distance loses unit characters; duration keeps two characters."""
    dist, dur = F.col("distance"), F.col("duration")
    return runs.select(
        "order_id", "runner_id",
        null_text_to_empty("pickup_time").alias("pickup_time"),
        F.when(dist == "null", "").otherwise(strip_charset(dist, DISTANCE_STRIP)).alias("distance"),
        F.when(dur == "null", "").otherwise(F.substring(dur, 1, 2)).alias("duration"),
        null_text_to_empty("cancellation", null_too=True).alias("cancellation"),
    )


def cleaned_distance(distance: Column | str) -> Column:
    """Distance in km as the cleaning leaves it, read as a number (NULL if it is none)."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.trim(strip_charset(d, DISTANCE_STRIP)).try_cast("decimal(20,6)")


def two_char_minutes(duration: Column | str) -> Column:
    """Minutes read from the first two characters of the duration text."""
    d = F.col(duration) if isinstance(duration, str) else duration
    return leading_integer(F.substring(d, 1, 2))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_orders")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runner_orders")


def _delivered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _runs(spark, data_dir).where(delivered())


def _delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).join(_delivered_runs(spark, data_dir), "order_id")


def delivery_clean_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pizza lines with normalised modifier lists, written as a table that a rerun replaces."""
    path = output_path(spark, "delivery_clean_orders", out_dir)
    return replace_table(clean_orders(_orders(spark, data_dir)), path)


def delivery_clean_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Courier records with cleaned text fields, written as a table that a rerun replaces."""
    path = output_path(spark, "delivery_clean_runs", out_dir)
    return replace_table(clean_runs(_runs(spark, data_dir)), path)


def delivery_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pizzas ordered."""
    return _orders(spark, data_dir).agg(F.count(F.lit(1)).alias("pizzas_ordered"))


def delivery_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders."""
    return _orders(spark, data_dir).agg(
        F.count_distinct("order_id").cast("bigint").alias("unique_customer_ordered")
    )


def delivery_successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of delivered orders."""
    return _delivered_runs(spark, data_dir).agg(F.count(F.lit(1)).alias("successful_orders"))


def delivery_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per pizza type (a NULL type is its own row)."""
    lines = _delivered_lines(spark, data_dir)
    return lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("pizzas_delivered"))


def delivery_items_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas on sale ordered per customer, cancelled orders included."""
    on_sale = F.col("pizza_id").isin(list(catalogs.PIZZA_PRICES))
    lines = _orders(spark, data_dir).where(on_sale)
    return lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("pizzas_ordered"))


def delivery_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas (non-NULL type) in each delivered order."""
    lines = _delivered_lines(spark, data_dir)
    return lines.groupBy("order_id").agg(F.count("pizza_id").alias("pizza_count"))


def _cleaned_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _delivered_runs(spark, data_dir).select("order_id")
    return clean_orders(_orders(spark, data_dir)).join(runs, "order_id")


def delivery_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered pizzas with any change and with none.

    After cleaning, a NULL ``exclusions`` stays NULL, so such a line counts in
    neither column; that is the legacy definition.
    """
    x, e = F.col("exclusions"), F.col("extras")
    lines = _cleaned_delivered_lines(spark, data_dir)
    return lines.groupBy("customer_id").agg(
        F.count_if(x.isNotNull() & ((x != "") | (e != ""))).alias("pizzas_changed"),
        F.count_if((x == "") & (e == "")).alias("pizzas_unchanged"),
    )


def delivery_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    x, e = F.col("exclusions"), F.col("extras")
    lines = _cleaned_delivered_lines(spark, data_dir)
    return lines.agg(F.count_if((x != "") & (e != "")).alias("pizza_with_exclusions_and_extras"))


def delivery_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per hour of day (hours with none are absent)."""
    o = _orders(spark, data_dir)
    return o.groupBy(F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("pizzas"))


def delivery_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per three-letter weekday name."""
    o = _orders(spark, data_dir)
    return o.groupBy(weekday_short("order_time").alias("day")).agg(F.count(F.lit(1)).alias("pizzas"))


def delivery_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers per ISO week number of their registration date, with the years pooled."""
    week = F.weekofyear("registration_date").alias("registration_week")
    return read_table(spark, data_dir, "runners").groupBy(week).agg(F.count(F.lit(1)).alias("runner_registration"))


def _pickup_seconds(order_time: str = "order_time") -> Column:
    """Whole seconds from order to a parseable pickup time, else NULL."""
    return seconds_between(F.col(order_time), ntz_from_text("pickup_time"))


def delivery_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minute field of (pickup - order time) per courier over delivered lines, 0 dp.

    Only the minute field of the elapsed time is used (75 minutes counts as
    15) and every pizza line weighs once, as in the legacy definition.
    """
    lines = _delivered_lines(spark, data_dir).select(
        "runner_id", minute_field(_pickup_seconds()).alias("_m")
    ).where(F.col("_m").isNotNull())
    return lines.groupBy("runner_id").agg(round_ratio(F.sum("_m"), F.count("_m"), 0).alias("avg_minutes"))


def delivery_pickup_minutes_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole minutes from order to pickup per courier, each order once, 1 dp."""
    placed = _orders(spark, data_dir).groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    orders = _delivered_runs(spark, data_dir).join(placed, "order_id").select(
        "runner_id", F.floor(_pickup_seconds() / 60).alias("_lag")
    ).where(F.col("_lag").isNotNull())
    return orders.groupBy("runner_id").agg(round_ratio(F.sum("_lag"), F.count("_lag"), 1).alias("avg_minutes"))


def delivery_prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup-lag minute field by number of pizzas in the order, 1 dp."""
    sizes = _orders(spark, data_dir).groupBy("order_id", "order_time").agg(
        F.count(F.lit(1)).alias("number_of_pizzas")
    )
    orders = sizes.join(_delivered_runs(spark, data_dir), "order_id").select(
        "number_of_pizzas", minute_field(_pickup_seconds()).alias("_m")
    )
    return orders.groupBy("number_of_pizzas").agg(round_ratio(F.sum("_m"), F.count("_m"), 1).alias("avg_minutes"))


def delivery_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned distance per customer over delivered lines, 1 dp."""
    lines = _delivered_lines(spark, data_dir).select(
        "customer_id", (cleaned_distance("distance") * MICRO).cast("bigint").alias("_km")
    )
    return lines.groupBy("customer_id").agg(
        round_ratio(F.sum("_km"), F.count("_km") * MICRO, 1).alias("avg_distance")
    )


def delivery_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest delivered duration (first two characters read as minutes)."""
    minutes = two_char_minutes("duration")
    runs = _delivered_runs(spark, data_dir)
    return runs.agg((F.max(minutes) - F.min(minutes)).cast("bigint").alias("range"))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """km/h per delivered order as ``round(km / minutes, 2) * 60`` (rounded before scaling)."""
    # Parse once into columns; the exact rounding refers to its inputs several times.
    runs = _delivered_runs(spark, data_dir).select(
        "runner_id", "order_id",
        (cleaned_distance("distance") * MICRO).cast("bigint").alias("_km"),
        two_char_minutes("duration").alias("_min"),
    ).where(F.col("_km").isNotNull() & F.col("_min").isNotNull())
    speed = (round_ratio("_km", F.col("_min") * MICRO, 2) * 60).cast("decimal(20,2)")
    return runs.select("runner_id", "order_id", speed.alias("speed_km_per_hr"))


def delivery_speed_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """km/h per delivered order from the full parsed distance and duration, rounded last."""
    runs = _delivered_runs(spark, data_dir).select(
        "runner_id", "order_id",
        (leading_decimal("distance") * MICRO).cast("bigint").alias("_km"),
        leading_integer("duration").alias("_min"),
    ).where(F.col("_km").isNotNull() & (F.col("_min") > 0))
    return runs.select(
        "runner_id", "order_id", round_ratio(F.col("_km") * 60, F.col("_min") * MICRO, 2).alias("speed_km_per_hr")
    )


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each courier's assigned orders that were delivered, 0 dp."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("runner_id").agg(
        round_ratio(F.count_if(delivered()), F.count(F.lit(1)), 0, factor=100).alias("delivery_success")
    )


def _toppings(spark: SparkSession, data_dir: str) -> Column:
    """Topping names by id, read once as a map; the catalogue is as small as a menu."""
    entry = F.struct(F.col("topping_id").cast("int"), "topping_name")
    return read_table(spark, data_dir, "pizza_toppings").agg(F.map_from_entries(F.collect_set(entry))).scalar()


def _named(ids: Column | str, names: Column | str = "_toppings") -> Column:
    """Names of topping ids; an id that the catalogue lacks stays as its number."""
    return F.transform(ids, lambda i: F.coalesce(F.try_element_at(names, i), i.cast("string")))


def _pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pizza_id``, ``pizza_name`` and ``recipe``, its topping ids in the recipe's order."""
    recipes = read_table(spark, data_dir, "pizza_recipes").select("pizza_id", id_list("toppings").alias("recipe"))
    return read_table(spark, data_dir, "pizza_names").join(recipes, "pizza_id", "left")


def delivery_recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pizza's standard ingredient names as one list, with lines ordered.

    The list follows the recipe's order. ``lines_ordered`` counts the pizza's
    order lines, 0 for one that was never ordered.
    """
    ordered = _orders(spark, data_dir).groupBy(F.col("pizza_id").cast("bigint").alias("pizza_id")).agg(F.count(F.lit(1)).alias("lines_ordered"))
    pizzas = _pizzas(spark, data_dir).withColumn("_toppings", _toppings(spark, data_dir))
    return pizzas.join(ordered, "pizza_id", "left").select(
        "pizza_id", "pizza_name", F.array_join(_named("recipe"), ", ").alias("toppings"), F.coalesce("lines_ordered", F.lit(0)).alias("lines_ordered")
    )


def _top_modifier(spark: SparkSession, data_dir: str, column: str, count_name: str, k: int) -> DataFrame:
    ids = _orders(spark, data_dir).select(F.explode(id_list(column)).alias("topping_id"))
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col("topping_id").asc()], k)


def delivery_top_extra(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` most requested extra toppings over all lines."""
    return _top_modifier(spark, data_dir, "extras", "topping_count", k)


def delivery_top_exclusion(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` most excluded toppings over all lines."""
    return _top_modifier(spark, data_dir, "exclusions", "exclusion_count", k)



def _described_lines(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """Order lines with their pizza's name and recipe, both modifier lists as ids and the topping names."""
    pizzas = _pizzas(spark, data_dir).withColumnRenamed("pizza_id", "_pizza")
    return (
        lines.join(pizzas, F.col("pizza_id") == F.col("_pizza"), "left")
        .withColumn("pizza_name", F.coalesce("pizza_name", F.lit("Unknown pizza")))
        .withColumns({"_excluded": id_list("exclusions"), "_extra": id_list("extras"), "_toppings": _toppings(spark, data_dir)})
    )


def _line_ingredients() -> Column:
    """Ingredient ids of a described line: the recipe without exclusions, plus every extra."""
    recipe = F.coalesce("recipe", F.array().cast("array<int>"))
    return F.concat(F.array_except(recipe, "_excluded"), "_extra")


def delivery_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label for every pizza line: its name, then '- Exclude' and '- Extra' with topping names."""
    lines = _described_lines(spark, data_dir, _orders(spark, data_dir))
    part = lambda word, ids: F.when(F.size(ids) > 0, F.concat(F.lit(f" - {word} "), F.array_join(_named(ids), ", "))).otherwise("")
    label = F.concat("pizza_name", part("Exclude", "_excluded"), part("Extra", "_extra"))
    return lines.select("order_id", "customer_id", "pizza_id", "exclusions", "extras", label.alias("order_item"))


def delivery_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pizza line, its name and ingredients in alphabetical order, with '2x' before doubled ones."""
    lines = _described_lines(spark, data_dir, _orders(spark, data_dir)).withColumn("_names", _named(_line_ingredients()))
    names = F.col("_names")

    def with_count(n: Column) -> Column:
        # occurrences of n = size of the list minus its size without n
        times = F.size(names) - F.size(F.array_remove(names, n))
        return F.concat(F.when(times > 1, F.concat(times.cast("string"), F.lit("x"))).otherwise(""), n)

    counted = F.transform(F.array_sort(F.array_distinct(names)), with_count)
    label = F.concat("pizza_name", F.lit(": "), F.array_join(counted, ", "))
    return lines.select("order_id", "customer_id", "pizza_id", "exclusions", "extras", label.alias("ingredients"))


def delivery_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity of each ingredient across delivered pizzas, most used first.

    An ingredient that the topping catalogue lacks has a null name.
    """
    lines = _described_lines(spark, data_dir, _delivered_lines(spark, data_dir))
    counts = lines.select(F.explode(_line_ingredients()).alias("topping_id")).groupBy("topping_id").agg(F.count(F.lit(1)).alias("quantity"))
    names = read_table(spark, data_dir, "pizza_toppings").select(F.col("topping_id").cast("int").alias("topping_id"), "topping_name")
    return counts.join(names, "topping_id", "left").select("topping_id", "topping_name", "quantity").orderBy(F.desc("quantity"), "topping_id")


def _publishable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines with ``problem``: why a line can't be used, or null."""
    known = read_table(spark, data_dir, "pizza_names").select(F.col("pizza_id").alias("_known")).distinct()
    problem = F.when(F.col("pizza_id").isNull(), "no pizza").when(F.col("_known").isNull(), "unknown pizza")
    lines = clean_orders(_orders(spark, data_dir))
    return lines.join(known, F.col("pizza_id") == F.col("_known"), "left").select(*lines.columns, problem.alias("problem"))


def _publishable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier records with typed values and ``problem``; a cancelled run may lack its values."""
    values = {"pickup_time": ntz_from_text("pickup_time"), "distance_km": leading_decimal("distance"), "duration_minutes": leading_integer("duration")}
    missing = F.concat_ws(", ", *(F.when(value.isNull(), name) for name, value in values.items()))
    problem = F.when(delivered() & (missing != ""), F.concat(F.lit("unreadable: "), missing))
    return _runs(spark, data_dir).select(
        "order_id", "runner_id", *(value.alias(name) for name, value in values.items()), "cancellation", problem.alias("problem")
    )


def delivery_publish(spark: SparkSession, data_dir: str, database: str = "delivery", out_dir: str | None = None) -> DataFrame:
    """Publish both delivery tables in a database and account for every row.

    ``orders`` holds the cleaned order lines, ``runs`` the courier records with
    typed values. Rows that can't be used go to ``quarantine`` with their table, the
    ``problem`` and the row as JSON. ``orders`` and ``runs`` can also be queried by
    name in this session. A rerun replaces all three. Returns, for each published table, the
    rows read, published and set aside.
    """
    sources = {
        "orders": (_orders(spark, data_dir), _publishable_orders(spark, data_dir)),
        "runs": (_runs(spark, data_dir), _publishable_runs(spark, data_dir)),
    }
    aside, published = None, {}
    for name, (_, judged) in sources.items():
        published[name] = publish_table(judged.where("problem IS NULL").drop("problem"), database, name, out_dir)
        published[name].createOrReplaceTempView(name)
        row = F.to_json(F.struct(*(c for c in judged.columns if c != "problem")))
        bad = judged.where("problem IS NOT NULL").select(F.lit(name).alias("table_name"), "problem", row.alias("record"))
        aside = bad if aside is None else aside.unionByName(bad)
    quarantine = publish_table(aside, database, "quarantine", out_dir)
    report = None
    for name, (raw, _) in sources.items():
        rows = raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            published[name].agg(F.count(F.lit(1))).scalar().alias("rows_published"),
            quarantine.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar().alias("rows_quarantined"),
        )
        report = rows if report is None else report.unionByName(rows)
    return report


def delivery_order_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per delivered order with its times, speed and number of pizzas, written as a table.

    Orders with a missing measure are kept. Minutes are whole and count from the
    order's earliest line; speed comes from the full distance and duration.
    """
    placed = _orders(spark, data_dir).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizzas")
    )
    orders = _delivered_runs(spark, data_dir).join(placed, "order_id").select(
        "order_id", "customer_id", "runner_id", "order_time", "pizzas",
        ntz_from_text("pickup_time").alias("pickup_time"),
        F.floor(_pickup_seconds() / 60).cast("bigint").alias("pickup_minutes"),
        leading_integer("duration").cast("int").alias("duration_minutes"),
        (leading_decimal("distance") * MICRO).cast("bigint").alias("_km"),
    )
    speed = round_ratio(F.col("_km") * 60, F.col("duration_minutes") * F.lit(MICRO).cast("bigint"), 2)
    report = orders.select(
        "order_id", "customer_id", "runner_id", "order_time", "pickup_time", "pickup_minutes", "duration_minutes",
        speed.alias("speed_km_per_hr"), "pizzas",
    )
    return replace_table(report, output_path(spark, "delivery_order_report", out_dir))


def delivery_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of delivered pizzas, the extras surcharge, courier pay per km, and what is left.

    Pizzas are priced per type, each extra topping adds a fixed charge, and
    couriers are paid per kilometre once per delivered order.
    """
    prices = F.create_map(*(F.lit(x) for pair in catalogs.PIZZA_PRICES.items() for x in pair))
    lines = _delivered_lines(spark, data_dir)
    sales = lines.agg(
        F.sum(prices[F.col("pizza_id")]).cast("bigint").alias("pizza_revenue"),
        (F.sum(F.size(id_list("extras"))) * catalogs.EXTRA_CHARGE).cast("bigint").alias("extras_revenue"),
    )
    rate = F.lit(catalogs.COURIER_PAY_PER_KM).cast("decimal(10,2)")
    pay = _delivered_runs(spark, data_dir).agg(
        F.sum(cleaned_distance("distance") * rate).cast("decimal(20,2)").alias("courier_pay")
    )
    return sales.withColumn("courier_pay", pay.scalar()).select(
        "pizza_revenue", "extras_revenue", "courier_pay",
        (F.col("pizza_revenue") + F.col("extras_revenue")).alias("total_revenue"),
        (F.col("pizza_revenue") - F.coalesce("courier_pay", F.lit(0))).cast("decimal(20,2)").alias("left_after_courier_pay"),
    )


def delivery_clean_runs_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier records with typed values: parsed pickup time, km, whole minutes, NULL for missing.

    Unlike the text cleaning, durations of 100 minutes or more are kept whole
    and distances lose their unit without leaving a trailing space.
    """
    runs = _runs(spark, data_dir)
    return runs.select(
        "order_id", "runner_id",
        ntz_from_text("pickup_time").alias("pickup_time"),
        leading_decimal("distance").cast("decimal(20,2)").alias("distance_km"),
        leading_integer("duration").cast("int").alias("duration_minutes"),
        F.when(~delivered(), F.col("cancellation")).alias("cancellation"),
    )


def delivery_successful_orders_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per courier."""
    return _delivered_runs(spark, data_dir).groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))


def delivery_items_by_customer_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per customer and pizza type."""
    lines = _orders(spark, data_dir).where(F.col("pizza_id").isNotNull())
    return lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("pizzas_ordered"))


def delivery_items_per_order_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of pizzas delivered in one order."""
    per_order = delivery_items_per_order(spark, data_dir)
    return per_order.agg(F.max("pizza_count").alias("max_pizzas"))


def delivery_avg_distance_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery distance per customer, each delivered order weighing once, 1 dp."""
    customers = _orders(spark, data_dir).select("order_id", "customer_id").distinct()
    runs = _delivered_runs(spark, data_dir).join(customers, "order_id").select(
        "customer_id", (leading_decimal("distance") * MICRO).cast("bigint").alias("_km")
    )
    return runs.groupBy("customer_id").agg(round_ratio(F.sum("_km"), F.count("_km") * MICRO, 1).alias("avg_distance"))


def delivery_prep_by_size_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole minutes from order to pickup by number of pizzas in the order, 1 dp."""
    sizes = _orders(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("number_of_pizzas"), F.min("order_time").alias("order_time")
    )
    orders = sizes.join(_delivered_runs(spark, data_dir), "order_id").select(
        "number_of_pizzas", F.floor(_pickup_seconds() / 60).alias("_lag")
    )
    return orders.groupBy("number_of_pizzas").agg(round_ratio(F.sum("_lag"), F.count("_lag"), 1).alias("avg_minutes"))


def delivery_couriers_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, the most couriers on the road at one moment and the seconds that all spend there.

    A courier is on the road from a pickup until the delivery's minutes have
    passed, and counts once however many deliveries overlap. Deliveries are cut at full hours
    first, so a sweep over time holds one hour at a time.
    """
    epoch, hour = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), 3600
    trips = _delivered_runs(spark, data_dir).select(
        "runner_id", seconds_between(epoch, ntz_from_text("pickup_time")).alias("start"), (leading_integer("duration") * 60).alias("seconds")
    ).where("seconds > 0")
    end = F.col("start") + F.col("seconds")
    hours = F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((end - 1) / hour)))
    pieces = (
        trips.select("runner_id", "start", end.alias("end"), hours.alias("hour"))
        .select("runner_id", "hour", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("end", (F.col("hour") + 1) * hour).alias("end"))
        .distinct()
    )
    by_courier = Window.partitionBy("hour", "runner_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(by_courier))  # what earlier pieces leave over
    alone = pieces.select("hour", covered.alias("start"), "end").where("start < end")
    moves = alone.select("hour", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("m"))
    moves = moves.groupBy("hour", "m.at", "m.step").agg(F.sum("m.step").alias("couriers"))
    sweep = Window.partitionBy("hour").orderBy("at", "step")  # those who return make room before others leave
    return moves.withColumn("on_road", F.sum("couriers").over(sweep)).groupBy("hour").agg(
        F.max("on_road").alias("peak_couriers"), (-F.sum(F.col("at") * F.col("couriers"))).alias("courier_seconds")
    ).select(F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"), "peak_couriers", "courier_seconds")
