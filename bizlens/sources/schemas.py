"""Declared schemas of the raw operational tables.

Every field is nullable because no source declares a constraint; the jobs
handle NULLs explicitly. Reading with a declared schema (instead of inferring
it) pins the types, avoids a schema-discovery pass over the files and makes a
drifted source fail loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # diner loyalty
    "diner_menu": _schema(
        ("product_id", IntegerType()), ("product_name", StringType()), ("price", IntegerType())
    ),
    "diner_members": _schema(("customer_id", StringType()), ("join_date", DateType())),
    "diner_sales": _schema(
        ("customer_id", StringType()), ("order_date", DateType()), ("product_id", IntegerType())
    ),
    # pizza delivery
    "pizza_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("pizza_id", IntegerType()),
        ("exclusions", StringType()),
        ("extras", StringType()),
        ("order_time", TimestampNTZType()),
    ),
    "runner_orders": _schema(
        ("order_id", LongType()),
        ("runner_id", IntegerType()),
        ("pickup_time", StringType()),
        ("distance", StringType()),
        ("duration", StringType()),
        ("cancellation", StringType()),
    ),
    "runners": _schema(
        ("runner_id", LongType()),
        ("registration_date", DateType()),
    ),
    "pizza_names": _schema(("pizza_id", LongType()), ("pizza_name", StringType())),
    "pizza_recipes": _schema(("pizza_id", LongType()), ("toppings", StringType())),
    "pizza_toppings": _schema(("topping_id", LongType()), ("topping_name", StringType())),
    # subscriptions
    "plan_changes": _schema(
        ("customer_id", LongType()), ("plan_id", IntegerType()), ("start_date", DateType())
    ),
    # ledger
    "node_allocations": _schema(
        ("customer_id", LongType()),
        ("region_id", IntegerType()),
        ("node_id", IntegerType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
    ),
    "account_txns": _schema(
        ("customer_id", LongType()),
        ("txn_date", DateType()),
        ("txn_type", StringType()),
        ("txn_amount", IntegerType()),
    ),
    # weekly retail sales
    "weekly_sales": _schema(
        ("week_date", StringType()),
        ("region", StringType()),
        ("platform", StringType()),
        ("segment", StringType()),
        ("customer_type", StringType()),
        ("transactions", IntegerType()),
        ("sales", IntegerType()),
    ),
    # shop clickstream
    "page_hierarchy": _schema(
        ("page_id", IntegerType()),
        ("page_name", StringType()),
        ("product_category", StringType()),
        ("product_id", IntegerType()),
    ),
    "web_users": _schema(
        ("user_id", LongType()), ("cookie_id", StringType()), ("start_date", TimestampNTZType())
    ),
    "web_events": _schema(
        ("visit_id", StringType()),
        ("cookie_id", StringType()),
        ("page_id", IntegerType()),
        ("event_type", IntegerType()),
        ("sequence_number", IntegerType()),
        ("event_time", TimestampType()),
    ),
}

# Output schema of the per-visit summary shared by batch and streaming jobs.
VISIT_SUMMARY = _schema(
    ("user_id", LongType()),
    ("visit_id", StringType()),
    ("visit_start_time", TimestampType()),
    ("page_views", LongType()),
    ("cart_adds", LongType()),
    ("purchase", IntegerType()),
    ("campaign_name", StringType()),
    ("impression", LongType()),
    ("click", LongType()),
    ("cart_products", StringType()),
)
