"""Expected rows, worked out by hand, for the weekly sales and shop reports and two ledger reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bizlens.plans import clickstream, ledger, sales, subscriptions
from tests.tables import rows, write_tables


def check(module, spark, data: str, expected: dict[str, list[tuple]], **params) -> None:
    got = {name: sorted(rows(getattr(module, name)(spark, data, **params)), key=repr) for name in expected}
    assert got == {name: sorted(want, key=repr) for name, want in expected.items()}


@pytest.fixture(scope="module")
def stores(spark) -> str:
    """Weeks 13, 24, 25 (twice the same row) and 37 of 2020 and week 13 of 2019."""
    weekly = [
        ("15/6/20", "ASIA", "Retail", "C1", "New", 10, 300),
        ("15/6/20", "ASIA", "Retail", "C1", "New", 10, 300),
        ("8/6/20", "ASIA", "Shopify", "F3", "Existing", 4, 200),
        ("7/9/20", "EUROPE", "Retail", None, "Guest", 0, 100),
        ("23/3/20", "EUROPE", "Retail", "null", "Guest", 5, 50),
        ("25/3/19", "ASIA", "Retail", "C4", "New", 3, 100),
    ]
    return write_tables(spark, {"weekly_sales": weekly})


def test_sales_totals_and_shares(spark, stores):
    full = D("100.00")
    check(sales, spark, stores, {
        "sales_week_day": [("Monday",)],
        "sales_missing_weeks": [(n, None) for n in range(1, 53) if n not in (13, 24, 25, 37)],
        "sales_yearly_transactions": [(2019, 3), (2020, 29)],
        "sales_by_region": [("ASIA", 900), ("EUROPE", 150)],
        "sales_platform_transactions": [("Retail", 28), ("Shopify", 4)],
        "sales_platform_share": [(2020, 6, D("25.00"), D("75.00")), (2020, 9, None, full), (2020, 3, None, full), (2019, 3, None, full)],
        "sales_demographic_share": [(2020, D("21.05"), D("63.16"), D("15.79")), (2019, None, full, None)],
        "sales_retail_contribution": [
            ("Young Adults", "Couples", 600, D("57.14")), ("unknown", "Unknown", 150, D("14.29")), ("Retirees", "Couples", 100, D("9.52")),
        ],
        "sales_retail_contribution_fixed": [
            ("Young Adults", "Couples", 600, D("70.59")), ("unknown", "Unknown", 150, D("17.65")), ("Retirees", "Couples", 100, D("11.76")),
        ],
        "sales_avg_transaction": [(2020, "Retail", D(23), 30), (2020, "Shopify", D(50), 50), (2019, "Retail", D(33), 33)],
    })


def test_sales_before_and_after_the_change(spark, stores):
    guests = (50, D("100.00"))
    check(sales, spark, stores, {
        "sales_baseline_week": [(25,)],
        "sales_impact_12w": [(450, D("180.00"))],
        "sales_impact_12w_fixed": [(350, D("140.00"))],
        "sales_impact_12w_by_year": [(2019, None, None), (2020, 450, D("180.00"))],
        "sales_impact_by_region": [("ASIA", 400, D("200.00")), ("EUROPE", *guests)],
        "sales_impact_by_platform": [("Retail", 650, D("1300.00")), ("Shopify", None, None)],
        "sales_impact_by_age_band": [("Young Adults", None, None), ("Retirees", None, None), ("unknown", *guests)],
        "sales_impact_by_demographic": [("Couples", None, None), ("Families", None, None), ("Unknown", *guests)],
        "sales_impact_by_customer_type": [("New", None, None), ("Existing", None, None), ("Guest", *guests)],
    })


def test_cleaned_weekly_rows(spark, stores, scratch):
    found = sales.sales_clean_weekly(spark, stores, out_dir=f"{scratch}/weekly-by-hand")
    columns = ["week_date", "week_number", "month_number", "year_number", "segment", "age_band", "demographic", "avg_transaction"]
    first = (dt.date(2020, 6, 15), 25, 6, 2020, "C1", "Young Adults", "Couples", D("30.00"))
    assert sorted(rows(found.where("year_number = 2020"), columns), key=repr) == sorted([
        first, first,
        (dt.date(2020, 6, 8), 24, 6, 2020, "F3", "Retirees", "Families", D("50.00")),
        (dt.date(2020, 9, 7), 37, 9, 2020, None, "unknown", "Unknown", None),
        (dt.date(2020, 3, 23), 13, 3, 2020, "null", "unknown", "Unknown", D("10.00")),
    ], key=repr)


@pytest.fixture(scope="module")
def shop(spark) -> str:
    """Visit a buys a pear and a plum, b leaves two pears behind, c a rake; the cookie of d belongs to nobody."""
    pages = [(1, "Home", None, None), (2, "Checkout", None, None), (3, "Pear", "Fruit", 1), (4, "Plum", "Fruit", 2), (5, "Rake", "Tools", 3)]
    steps = {
        "a": [(1, 3), (2, 3), (2, 4), (1, 2), (3, 1)],
        "b": [(1, 3), (2, 3), (2, 3), (1, 2)],
        "c": [(1, 5), (2, 5), (1, None), (4, 1)],
        "d": [(4, 1)],
    }
    at = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)
    events = [(v, f"cookie {v}", page, kind, n, at) for v, own in steps.items() for n, (kind, page) in enumerate(own, 1)]
    since = dt.datetime(2024, 1, 1)
    users = [(1, "cookie a", since), (1, "cookie b", since), (2, "cookie c", since)]
    return write_tables(spark, {"web_events": events, "web_users": users, "page_hierarchy": pages})


def test_shop_funnels(spark, shop):
    check(clickstream, spark, shop, {
        "click_product_funnel": [("Pear", 1, 2, 3, 0, 1), ("Plum", 2, 0, 1, 0, 1), ("Rake", 3, 1, 1, 1, 0)],
        "click_product_funnel_fixed": [("Pear", 1, 2, 3, 2, 1), ("Plum", 2, 0, 1, 0, 1), ("Rake", 3, 1, 1, 1, 0)],
        "click_category_funnel": [("Fruit", 2, 4, 0, 0), ("Tools", 1, 1, 1, 0)],
        "click_category_funnel_fixed": [("Fruit", 2, 4, 2, 2), ("Tools", 1, 1, 1, 0)],
        "click_funnel_leaders": [
            ("viewed", "Pear", 2), ("added_to_cart", "Pear", 3), ("purchases", "Pear", 1), ("purchases", "Plum", 1), ("abandoned", "Rake", 1),
        ],
        "click_category_activity": [("Fruit", 2, 4), ("Tools", 1, 1)],
        "click_checkout_dropoff": [(D("100.00"),)],
    })


def test_shop_users_and_leading_pages(spark, shop):
    check(clickstream, spark, shop, {
        "click_user_count": [(2,)],
        "click_cookies_per_user": [(D("1.50"),)],
        "click_impression_reach": [(1,)],
        "click_monthly_visits_fixed": [(dt.date(2024, 1, 1), 4)],
        "click_top_pages": [("Home", 3), ("Pear", 2), ("Checkout", 2)],
    })
    check(clickstream, spark, shop, {
        "click_top_pages_fixed": [("Pear", 2), ("Checkout", 2)],
        "click_top_products": [(1, "Pear", "Fruit", 5), (3, "Rake", "Tools", 2)],
        "click_top_products_fixed": [(1, "Pear", 1), (2, "Plum", 1)],
    }, k=2)


def test_shop_visits(spark, shop, scratch):
    found = clickstream.click_visit_summary_fixed(spark, shop, out_dir=f"{scratch}/visits-by-hand")
    columns = ["user_id", "visit_id", "page_views", "cart_adds", "purchase", "campaign_name", "impression", "click", "cart_products"]
    campaign = "Seed Sowing Week"
    assert rows(found, columns) == [
        (1, "a", 2, 2, 1, campaign, 0, 0, "Pear, Plum"),
        (1, "b", 2, 2, 0, campaign, 0, 0, "Pear, Pear"),
        (2, "c", 2, 1, 0, campaign, 1, 0, "Rake"),
    ]


def test_events_count_for_every_campaign_that_runs(spark, scratch):
    """A view while two campaigns run, a cart add while one does, a purchase after both, and a stranger's view."""
    at = lambda *when: dt.datetime(2024, 2, *when, tzinfo=dt.timezone.utc)
    events = [
        ("e", "cookie e", 3, 1, 1, at(11, 12)), ("e", "cookie e", 3, 2, 2, at(12, 0, 10)), ("e", "cookie e", None, 3, 3, at(19)),
        ("f", "cookie f", 3, 1, 1, at(11, 12)),
    ]
    data = write_tables(spark, {
        "web_events": events, "web_users": [(1, "cookie e", dt.datetime(2024, 1, 1))], "page_hierarchy": [(3, "Pear", "Fruit", 1)],
    })
    found = clickstream.click_visit_summary(spark, data, out_dir=f"{scratch}/campaigns-by-hand")
    columns = ["campaign_name", "user_id", "visit_id", "page_views", "cart_adds", "purchases", "impression", "click", "cart_products"]
    assert {r["campaign_name"]: tuple(r[c] for c in columns[1:]) for r in found.collect()} == {
        "Seed Sowing Week": (1, "e", 1, 0, 0, 0, 0, None),
        "Tool Shed Days": (1, "e", 1, 1, 0, 0, 0, "Pear"),
        None: (1, "e", 0, 0, 1, 0, 0, None),
    }


def test_visit_summary_of_shared_visits_and_odd_rows(spark, scratch):
    """A visit by two cookies of one user and one of another, with a repeated row, an unknown page and an unknown type."""
    at = lambda minute: dt.datetime(2024, 1, 2, 9, minute, tzinfo=dt.timezone.utc)
    again = ("v", "phone", 3, 2, 2, at(2))
    events = [
        ("v", "laptop", 4, 2, 3, at(3)), again, again, ("v", "phone", 99, 2, 4, at(4)), ("v", "phone", None, 1, 1, at(1)),
        ("v", "other", 3, 9, 1, at(5)), ("v", "stranger", 3, 2, 1, at(0)),
    ]
    since = dt.datetime(2024, 1, 1)
    tables = {
        "web_events": events, "page_hierarchy": [(3, "Pear", "Fruit", 1), (4, "Plum", "Fruit", 2)],
        "web_users": [(1, "laptop", since), (1, "phone", since), (1, "phone", since), (2, "other", since)],
    }
    found = clickstream.click_visit_summary(spark, write_tables(spark, tables), out_dir=f"{scratch}/shared-visits")
    columns = ["user_id", "visit_id", "page_views", "cart_adds", "purchases", "cart_products"]
    assert sorted(tuple(r) for r in found.select(*columns, F.minute("visit_start_time")).collect()) == [
        (1, "v", 1, 4, 0, "Pear, Pear, Plum", 1), (2, "v", 0, 0, 0, None, 5),
    ]
    empty = write_tables(spark, tables | {"web_events": []})
    assert clickstream.click_visit_summary(spark, empty, out_dir=f"{scratch}/no-visits").count() == 0


def test_visitors_who_saw_a_campaign_against_others(spark, shop):
    assert rows(clickstream.click_campaign_comparison(spark, shop)) == [
        ("Seed Sowing Week", False, 1, 2, D("2.00"), D("2.00"), D("50.00")),
        ("Seed Sowing Week", True, 1, 1, D("2.00"), D("1.00"), D("0.00")),
    ]


def test_sales_per_region_and_month(spark, stores):
    found = rows(sales.sales_by_region_fixed(spark, stores))
    assert found == [("ASIA", 2019, 3, 100), ("ASIA", 2020, 6, 800), ("EUROPE", 2020, 3, 50), ("EUROPE", 2020, 9, 100)]


def test_balance_growth_counts_more_than_five_percent(spark):
    txns = [
        (1, dt.date(2021, 10, 1), "deposit", 100), (1, dt.date(2021, 11, 2), "deposit", 5), (1, dt.date(2021, 12, 2), "deposit", 6),
        (2, dt.date(2021, 11, 30), "withdrawal", 100), (2, dt.date(2021, 12, 1), "deposit", 10),
        (3, dt.date(2021, 12, 5), "deposit", 1), (4, dt.date(2021, 11, 5), "deposit", 50),
    ]
    check(ledger, spark, write_tables(spark, {"account_txns": txns}), {
        "ledger_balance_growth": [(dt.date(2021, 11, 1), 1, 0, D("0.00")), (dt.date(2021, 12, 1), 3, 2, D("66.67"))],
    })


def test_allocation_percentiles_are_interpolated(spark):
    start = dt.date(2021, 1, 1)
    stays = [(i, 1, 2, start, start + dt.timedelta(days=n)) for i, n in enumerate((10, 20, 40))]
    stays += [(7, 1, 3, start, dt.date(9999, 12, 31))]
    check(ledger, spark, write_tables(spark, {"node_allocations": stays}), {
        "ledger_allocation_percentiles": [(1, D("23.3"), D("20.0"), D("32.0"), D("38.0"))],
        "ledger_allocation_percentiles_fixed": [(1, D("23.3"), D("20.0"), D("32.0"), D("38.0"))],
        "ledger_nodes_by_region_fixed": [(1, 2)],
    })


def test_plan_spells_and_journeys(spark, scratch):
    day = lambda d: dt.date(2020, 1, d)
    changes = [(1, 0, day(1)), (1, 0, day(1)), (1, 2, day(8)), (1, 1, day(8)), (2, 0, day(3)), (3, 4, day(9)), (4, 0, day(2))]
    data = write_tables(spark, {"plan_changes": changes})
    spells = rows(subscriptions.subs_plan_spells(spark, data, out_dir=f"{scratch}/spells-by-hand").where("customer_id < 3").fillna(-1))
    assert [s[:4] for s in spells] == [(1, 0, day(1), 1), (1, 1, day(8), 2), (1, 2, day(8), -1), (2, 0, day(3), -1)]
    assert [s[4] for s in spells] == [day(8), day(8), None, None]
    check(subscriptions, spark, data, {"subs_journey": sorted({c for c in changes if c[0] < 4})})
