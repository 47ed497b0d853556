"""Delivery reports on a small order feed with every spelling of 'missing'."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.plans import delivery
from tests.tables import rows, write_tables

T = dt.datetime

# A small illustrative order feed: ten orders, fourteen pizzas, three couriers.
ORDERS = [
    (1, 101, 1, "", "", T(2021, 1, 1, 18, 5, 2)),
    (2, 101, 1, "", "", T(2021, 1, 1, 19, 0, 52)),
    (3, 102, 1, "", "", T(2021, 1, 2, 23, 51, 23)),
    (3, 102, 2, "", None, T(2021, 1, 2, 23, 51, 23)),
    (4, 103, 1, "4", "", T(2021, 1, 4, 13, 23, 46)),
    (4, 103, 1, "4", "", T(2021, 1, 4, 13, 23, 46)),
    (4, 103, 2, "4", "", T(2021, 1, 4, 13, 23, 46)),
    (5, 104, 1, "null", "1", T(2021, 1, 8, 21, 0, 29)),
    (6, 101, 2, "null", "null", T(2021, 1, 8, 21, 3, 13)),
    (7, 105, 2, "null", "1", T(2021, 1, 8, 21, 20, 29)),
    (8, 102, 1, "null", "null", T(2021, 1, 9, 23, 54, 33)),
    (9, 103, 1, "4", "1, 5", T(2021, 1, 10, 11, 22, 59)),
    (10, 104, 1, "null", "null", T(2021, 1, 11, 18, 34, 49)),
    (10, 104, 1, "2, 6", "1, 4", T(2021, 1, 11, 18, 34, 49)),
]
RUNS = [
    (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2021-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2021-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2021-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2021-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2021-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2021-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2021-01-11 18:50:20", "10km", "10minutes", "null"),
]


# An invented menu.
CATALOGUES = {
    "pizza_names": [(1, "Harbour"), (2, "Orchard")],
    "pizza_recipes": [(1, "5, 2, 1, 4"), (2, "4, 6")],
    "pizza_toppings": [(1, "Anchovies"), (2, "Basil"), (4, "Feta"), (5, "Olives"), (6, "Pears")],
}


@pytest.fixture(scope="module")
def feed(spark):
    return write_tables(spark, {"pizza_orders": ORDERS, "runner_orders": RUNS, **CATALOGUES})


def one(df):
    (row,) = df.collect()
    return tuple(row)


def test_counts(spark, feed):
    assert one(delivery.delivery_item_count(spark, feed)) == (14,)
    assert one(delivery.delivery_order_count(spark, feed)) == (10,)
    assert one(delivery.delivery_successful_orders(spark, feed)) == (8,)
    assert rows(delivery.delivery_items_by_type(spark, feed)) == [(1, 9), (2, 3)]
    assert rows(delivery.delivery_items_by_customer(spark, feed)) == [(101, 3), (102, 3), (103, 4), (104, 3), (105, 1)]
    per_order = dict(rows(delivery.delivery_items_per_order(spark, feed)))
    assert per_order == {1: 1, 2: 1, 3: 2, 4: 3, 5: 1, 7: 1, 8: 1, 10: 2}


def test_changes(spark, feed):
    got = rows(delivery.delivery_changed_items(spark, feed))
    assert got == [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert one(delivery.delivery_both_changes(spark, feed)) == (1,)


def test_volumes(spark, feed):
    assert dict(rows(delivery.delivery_hourly_volume(spark, feed))) == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert dict(rows(delivery.delivery_weekday_volume(spark, feed))) == {"Fri": 5, "Mon": 5, "Sat": 3, "Sun": 1}


def test_pickup_and_prep_minutes(spark, feed):
    got = dict(rows(delivery.delivery_pickup_minutes(spark, feed)))
    assert got == {1: Decimal("15"), 2: Decimal("23"), 3: Decimal("10")}
    prep = dict(rows(delivery.delivery_prep_by_size(spark, feed)))
    assert prep == {1: Decimal("12.0"), 2: Decimal("18.0"), 3: Decimal("29.0")}


def test_distance_duration_speed(spark, feed):
    dist = dict(rows(delivery.delivery_avg_distance(spark, feed)))
    assert dist == {101: Decimal("20.0"), 102: Decimal("16.7"), 103: Decimal("23.4"), 104: Decimal("10.0"), 105: Decimal("25.0")}
    assert one(delivery.delivery_duration_range(spark, feed)) == (30,)
    speed = {o: s for _, o, s in rows(delivery.delivery_speed(spark, feed))}
    expected = {1: "37.80", 2: "44.40", 3: "40.20", 4: "35.40", 5: "40.20", 7: "60.00", 8: "93.60", 10: "60.00"}
    assert speed == {k: Decimal(v) for k, v in expected.items()}
    fixed = {o: s for _, o, s in rows(delivery.delivery_speed_fixed(spark, feed))}
    assert fixed[1] == Decimal("37.50")  # 20 km in 32 minutes, rounded last


def test_success_rate_and_top_modifiers(spark, feed):
    assert dict(rows(delivery.delivery_success_rate(spark, feed))) == {1: Decimal(100), 2: Decimal(75), 3: Decimal(50)}
    assert rows(delivery.delivery_top_extra(spark, feed)) == [(1, 4)]
    assert rows(delivery.delivery_top_exclusion(spark, feed)) == [(4, 4)]


def test_cleaning_keeps_the_legacy_quirks(spark, feed, scratch):
    runs = {r[0]: r for r in delivery.delivery_clean_runs(spark, feed, out_dir=f"{scratch}/clean").collect()}
    assert runs[8]["distance"] == "23.4 "  # the space before 'km' survives the character trim
    assert runs[10]["duration"] == "10"
    assert runs[6]["pickup_time"] == "" and runs[3]["cancellation"] == ""
    lines = delivery.delivery_clean_orders(spark, feed, out_dir=f"{scratch}/clean").collect()
    assert sum(1 for r in lines if r["extras"] is None) == 0
    assert sum(1 for r in lines if r["exclusions"] == "null") == 0


def test_reports_per_order_instead_of_per_pizza(spark, feed):
    assert rows(delivery.delivery_successful_orders_fixed(spark, feed)) == [(1, 4), (2, 3), (3, 1)]
    assert one(delivery.delivery_items_per_order_fixed(spark, feed)) == (3,)
    assert rows(delivery.delivery_items_by_customer_fixed(spark, feed)) == [
        (101, 1, 2), (101, 2, 1), (102, 1, 2), (102, 2, 1), (103, 1, 3), (103, 2, 1), (104, 1, 3), (105, 2, 1),
    ]
    # Customer 102 had 13.4 km with two pizzas and 23.4 km with one.
    distance = dict(rows(delivery.delivery_avg_distance_fixed(spark, feed)))
    assert distance == {101: Decimal("20.0"), 102: Decimal("18.4"), 103: Decimal("23.4"), 104: Decimal("10.0"), 105: Decimal("25.0")}
    # One pizza: 10, 10, 10, 10 and 20 minutes; two: 21 and 15; three: 29.
    prep = rows(delivery.delivery_prep_by_size_fixed(spark, feed))
    assert prep == [(1, Decimal("12.0")), (2, Decimal("18.0")), (3, Decimal("29.0"))]


def test_courier_records_as_values(spark):
    runs = [RUNS[5], RUNS[7], (11, 2, "2021-01-12 10:00:00", "7.25km", "125 minutes", "null"), (12, 2, "soon", "far", None, "")]
    data = write_tables(spark, {"runner_orders": runs})
    assert {r[0]: tuple(r)[1:] for r in delivery.delivery_clean_runs_fixed(spark, data).collect()} == {
        6: (3, None, None, None, "Restaurant Cancellation"),
        8: (2, T(2021, 1, 10, 0, 15, 2), Decimal("23.40"), 15, None),
        11: (2, T(2021, 1, 12, 10), Decimal("7.25"), 125, None),
        12: (2, None, None, None, None),
    }


def test_recipes_come_from_the_tables(spark, feed):
    found = rows(delivery.delivery_recipe_ingredients(spark, feed))
    assert found == [(1, "Harbour", "Olives, Basil, Anchovies, Feta", 10), (2, "Orchard", "Feta, Pears", 4)]


def test_order_labels_and_ingredient_lists(spark, feed):
    labels = [r["order_item"] for r in delivery.delivery_order_labels(spark, feed).where("order_id = 10").collect()]
    assert sorted(labels) == ["Harbour", "Harbour - Exclude Basil, Pears - Extra Anchovies, Feta"]
    lists = {r["ingredients"] for r in delivery.delivery_ingredient_lists(spark, feed).where("order_id = 10").collect()}
    assert lists == {"Harbour: Anchovies, Basil, Feta, Olives", "Harbour: 2xAnchovies, 2xFeta, Olives"}


def test_ingredient_usage_and_revenue(spark, feed):
    usage = rows(delivery.delivery_ingredient_usage(spark, feed), ["topping_name", "quantity"])
    # Delivered: nine Harbours, two without Feta and one without Basil, and three Orchards, one without Feta; four extras.
    assert usage == [("Anchovies", 12), ("Basil", 8), ("Feta", 10), ("Olives", 9), ("Pears", 3)]
    (r,) = delivery.delivery_revenue(spark, feed).collect()
    assert (r["pizza_revenue"], r["extras_revenue"], r["total_revenue"]) == (138, 4, 142)
    assert r["courier_pay"] == Decimal("43.56") and r["left_after_courier_pay"] == Decimal("94.44")


def test_publishing_accounts_for_every_row(spark, feed, scratch):
    odd = write_tables(spark, {
        "pizza_orders": ORDERS + [(11, 101, None, "", "", T(2021, 1, 12)), (12, 101, 9, "null", "", T(2021, 1, 12))],
        "runner_orders": RUNS + [(11, 1, "soon", "3km", "", None), (12, 1, "2021-01-12 10:00:00", "3km", "7", "")],
        **CATALOGUES,
    })
    out = f"{scratch}/publish"
    want = [("orders", 16, 14, 2), ("runs", 12, 11, 1)]
    for _ in range(2):  # a rerun replaces the tables
        assert rows(delivery.delivery_publish(spark, odd, "published_for_test", out)) == want
        assert rows(spark.sql("SELECT table_name, problem FROM published_for_test.quarantine")) == [
            ("orders", "no pizza"), ("orders", "unknown pizza"), ("runs", "unreadable: pickup_time, duration_minutes")
        ]
    assert spark.sql("SELECT count(*) FROM orders JOIN runs USING (order_id) WHERE duration_minutes = 32").first()[0] == 1
    assert spark.table("published_for_test.runs").where("order_id = 9").first()["distance_km"] is None


def test_couriers_on_the_road(spark):
    # Courier 1 has two overlapping trips and one across an hour; courier 2 leaves as courier 1 returns.
    runs = [
        (1, 1, "2021-01-01 10:10:00", "1", "20 mins", ""), (2, 1, "2021-01-01 10:20:00", "1", "20", None),
        (3, 2, "2021-01-01 10:40:00", "1", "10", "null"), (4, 1, "2021-01-01 10:55:00", "1", "10", ""),
        (5, 3, "2021-01-01 10:00:00", "1", "50", "Customer Cancellation"), (6, 3, "2021-01-01 10:00:00", "1", "0", ""),
        (7, 4, "2021-01-01 10:45:00", "1", "1", ""),
    ]
    found = rows(delivery.delivery_couriers_on_road(spark, write_tables(spark, {"runner_orders": runs})))
    assert found == [(T(2021, 1, 1, 10), 2, 46 * 60), (T(2021, 1, 1, 11), 1, 5 * 60)]
