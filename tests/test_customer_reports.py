"""Expected rows, worked out by hand, for subscription, ledger, sales and clickstream reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bizlens.plans import clickstream, ledger, sales, subscriptions
from bizlens.sources.schemas import SCHEMAS


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write(spark, folder, **tables):
    for name, values in tables.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def plans(spark, scratch):
    """Customer 1 goes from trial by pro monthly to basic, 2 leaves after the trial, 3 takes the annual plan."""
    changes = [
        (1, 0, day("2020-01-24")), (1, 2, day("2020-01-31")), (1, 1, day("2020-04-30")), (1, 4, day("2020-06-15")),
        (2, 0, day("2020-03-01")), (2, 4, day("2020-03-08")), (2, 4, day("2020-03-08")),
        (3, 0, day("2020-12-01")), (3, 3, day("2021-01-10")),
    ]
    return write(spark, f"{scratch}/by-hand-plans", plan_changes=changes)


def test_payments(spark, plans):
    monthly = [(1, day(d), 2, D("19.90")) for d in ("2020-01-31", "2020-02-29", "2020-03-31")]
    basic = [(1, day(d), 1, D("9.90")) for d in ("2020-04-30", "2020-05-30")]
    annual = [(3, day(d), 3, D("199.00")) for d in ("2021-01-10", "2022-01-10")]
    assert rows(subscriptions.subs_payments(spark, plans)) == sorted(monthly + basic + annual, key=repr)
    assert rows(subscriptions.subs_payments(spark, plans, until=day("2020-02-28"))) == monthly[:1]


def test_payments_of_several_plans_started_on_one_day(spark, scratch):
    changes = [(1, 1, day("2022-12-01")), (1, 2, day("2022-12-01")), (1, 2, day("2022-12-31")), (2, 4, day("2022-12-01")), (2, 3, day("2022-12-01"))]
    data = write(spark, f"{scratch}/same-day-plans", plan_changes=changes)
    assert rows(subscriptions.subs_payments(spark, data)) == [(1, day("2022-12-01"), 2, D("19.90")), (1, day("2022-12-31"), 2, D("19.90"))]


def test_subscription_reports(spark, plans):
    expected = {
        "subs_customer_count": [(3,)],
        "subs_trials_by_month": [(1, "January", 1), (12, "December", 1), (3, "March", 1)],
        "subs_starts_since": [(3, 1)],
        "subs_trial_churn": [(1, D("33.3"))],
        "subs_post_trial_plans": [(2, 1, D("33.3")), (3, 1, D("33.3")), (4, 1, D("33.3"))],
        "subs_plan_snapshot": [(0, 1, D("33.3")), (4, 2, D("66.7"))],
        "subs_annual_upgrades": [(0,)],
        "subs_days_to_annual": [(D("40.0"),)],
        "subs_upgrade_histogram": [("30 - 60 days", 1)],
        "subs_downgrades": [(1,)],
        "subs_downgrades_fixed": [(1,)],
        "subs_trials_by_month_fixed": [(day(f"2020-{month}-01"), 1) for month in ("01", "12", "03")],
        "subs_annual_upgrades_fixed": [(0,)],
        "subs_upgrade_histogram_fixed": [(2, "30 - 60 days", 1)],
    }
    got = {name: rows(getattr(subscriptions, name)(spark, plans)) for name in expected}
    assert got == expected
    ((count, share),) = rows(subscriptions.subs_churn_rate(spark, plans))
    assert count == 2 and share == pytest.approx(200 / 3)
    assert rows(subscriptions.subs_annual_upgrades_fixed(spark, plans, year=2021)) == [(1,)]


def test_upgrade_gaps_at_the_edges_of_bins(spark, scratch):
    """Gaps of -1, 0, 29, 30, 359 and 360 days."""
    gaps = [-1, 0, 29, 30, 359, 360]
    changes = [(i, 0, day("2020-01-10")) for i in range(len(gaps))]
    changes += [(i, 3, day("2020-01-10") + dt.timedelta(days=gap)) for i, gap in enumerate(gaps)]
    data = write(spark, f"{scratch}/upgrade-gaps", plan_changes=changes)
    found = {r["bin"]: r["num_of_customers"] for r in subscriptions.subs_upgrade_histogram_fixed(spark, data).collect()}
    assert found == {0: 1, 1: 2, 2: 1, 12: 1, 13: 1}


@pytest.fixture(scope="module")
def bank(spark, scratch):
    """Customer 1 is on node 4 twice in a row, then on node 5 of region 2; 2 is on node 5 of region 1; 3 is on no node."""
    open_end = day("9999-12-31")
    stays = [
        (1, 1, 4, day("2021-09-01"), day("2021-09-11")), (1, 1, 4, day("2021-09-12"), day("2021-10-30")),
        (1, 2, 5, day("2021-10-31"), open_end), (2, 1, 5, day("2021-10-31"), open_end),
    ]
    txns = [
        (1, day("2021-09-05"), "deposit", 100), (1, day("2021-09-06"), "purchase", 30), (1, day("2021-11-30"), "deposit", 50),
        (1, day("2021-11-30"), "deposit", 5), (1, day("2021-11-30"), "withdrawal", 200),
        (2, day("2021-10-01"), "withdrawal", 20), (3, day("2021-12-31"), "deposit", 7),
    ]
    return write(spark, f"{scratch}/by-hand-bank", node_allocations=stays, account_txns=txns)


def test_node_balances(spark, bank):
    month = lambda m: dt.date(2021, m, 1)
    assert rows(ledger.ledger_node_balances(spark, bank)) == sorted(
        [(month(9), 1, 4, 1, 70)]
        + [(month(10), 2, 5, 1, 70), (month(10), 1, 5, 1, -20)]
        + [(month(m), region, 5, 1, total) for m in (11, 12) for region, total in ((2, -75), (1, -20))],
        key=repr,
    )


def test_node_of_a_month_end_covered_twice(spark, scratch):
    end = day("2021-12-31")
    stays = [(1, 3, 1, day("2021-12-01"), end), (1, 1, 2, day("2021-12-30"), end), (1, 1, 5, day("2021-12-30"), end), (1, 9, 9, day("2021-12-31"), day("2021-12-30"))]
    data = write(spark, f"{scratch}/two-nodes", node_allocations=stays, account_txns=[(1, day("2021-12-02"), "deposit", 3)])
    assert rows(ledger.ledger_node_balances(spark, data)) == [(day("2021-12-01"), 1, 5, 1, 3)]


def test_ledger_reports(spark, bank):
    expected = {
        "ledger_node_count": [(2,)],
        "ledger_nodes_by_region": [(1, 3), (2, 1)],
        "ledger_customers_by_region": [(1, 2), (2, 1)],
        "ledger_allocation_days": [(D("58.0"),)],
        "ledger_allocation_days_fixed": [(D("59.0"),)],
        "ledger_totals_by_type": [("deposit", 4, 162), ("purchase", 1, 30), ("withdrawal", 2, 220)],
        "ledger_deposit_summary": [(4, D("40.50"))],
        "ledger_deposit_summary_fixed": [(D("2.00"), D("29.33"))],
        "ledger_active_customers": [("November", 1)],
        "ledger_active_customers_fixed": [(day("2021-11-01"), 1)],
        "ledger_closing_balance": [(1, "November", -75), (1, "September", 70), (2, "October", -20), (3, "December", 7)],
    }
    got = {name: rows(getattr(ledger, name)(spark, bank)) for name in expected}
    assert got == expected
    month = lambda m: dt.date(2021, m, 1)
    balances = {(r.customer_id, r.month): r.closing_balance for r in ledger.ledger_closing_balance_fixed(spark, bank).collect()}
    first = dict(zip([(1, month(m)) for m in (9, 10, 11, 12)], [70, 70, -75, -75]))
    assert balances == first | {(2, month(m)): -20 for m in (10, 11, 12)} | {(3, month(12)): 7}


def test_four_week_impact_without_earlier_sales(spark, scratch):
    template = {"region": "ASIA", "platform": "Retail", "segment": "C3", "customer_type": "New", "transactions": 1}
    weeks = [("25/5/20", 0), ("22/6/20", 40), ("27/5/19", 80), ("24/6/19", 100), ("28/5/18", 5)]
    values = [tuple((template | {"week_date": d, "sales": s})[f.name] for f in SCHEMAS["weekly_sales"].fields) for d, s in weeks]
    data = write(spark, f"{scratch}/no-earlier-sales", weekly_sales=values)
    assert rows(sales.sales_totals_4w(spark, data)) == [(0, 40)]
    assert rows(sales.sales_impact_4w(spark, data)) == [(None, None)]
    assert rows(sales.sales_impact_4w_by_year(spark, data)) == [(2018, None, None), (2019, 20, D("25.00")), (2020, None, None)]


@pytest.fixture(scope="module")
def pages():
    return [(1, "Home", None, None), (2, "Checkout", None, None), (3, "Pear", "Fruit", 1)]


def shop(spark, folder, pages, visits):
    """A shop whose visits are lists of (sequence number, event type, page)."""
    at = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)
    events = [(v, f"cookie of {v}", page, kind, number, at) for v, steps in visits.items() for number, kind, page in steps]
    return write(spark, folder, web_events=events, page_hierarchy=pages)


def test_funnel_fallout(spark, scratch, pages):
    view, cart, checkout, buy = (1, 3), (2, 3), (1, 2), (3, 1)
    number = lambda *steps: [(i, *s) for i, s in enumerate(steps, 1)]
    visits = {
        "all": number((1, 1), view, cart, (4, 1), checkout, buy),
        "repeated": number(view, cart, checkout, buy) * 2,
        "cart first": number(cart, view, checkout, buy),
        "second try": number(cart, checkout, view, checkout, cart, buy, checkout),
        "same number": [(1, *view), (1, *cart), (2, *checkout), (3, *buy)],
        "home only": number((1, 1)),
        "unknown page": number((1, 99), (1, None)),
    }
    data = shop(spark, f"{scratch}/fallout", pages, visits)
    assert rows(clickstream.click_funnel_fallout(spark, data)) == [
        (1, 7, None), (2, 5, D("28.57")), (3, 3, D("40.00")), (4, 3, D("0.00")), (5, 2, D("33.33"))
    ]


def test_funnel_fallout_of_events_without_number_or_type(spark, scratch, pages):
    visits = {
        "unnumbered view": [(None, 1, 3), (2, 2, 3)],
        "untyped": [(1, None, 3), (2, 2, 3)],
        "unnumbered cart": [(1, 1, 3), (None, 2, 3), (3, 1, 2)],
        "between": [(1, 1, 3), (None, None, None), (2, 2, 3)],
    }
    data = shop(spark, f"{scratch}/gaps", pages, visits)
    assert rows(clickstream.click_funnel_fallout(spark, data))[:3] == [(1, 4, None), (2, 2, D("50.00")), (3, 1, D("50.00"))]


def test_funnel_fallout_without_events(spark, scratch, pages):
    data = shop(spark, f"{scratch}/no-events", pages, {})
    assert rows(clickstream.click_funnel_fallout(spark, data)) == [(s, 0, None) for s in range(1, 6)]


def test_clickstream_reports(spark, scratch, pages):
    visits = {
        "a": [(1, 1, 3), (2, 2, 3), (3, 1, 2), (4, 3, 1)],
        "b": [(1, 1, 3), (2, 2, 3), (3, 1, 2)],
        "c": [(1, 1, 3)],
    }
    data = shop(spark, f"{scratch}/small-shop", pages, visits)
    expected = {
        "click_monthly_visits": [("January", 3)],
        "click_events_by_type": [(1, 5), (2, 2), (3, 1)],
        "click_purchase_rate": [(D("33.33"),)],
        "click_checkout_dropoff_fixed": [(D("50.00"),)],
        "click_view_to_purchase": [("Pear", D("33.33"))],
        "click_view_to_cart": [(D("66.67"),)],
        "click_cart_to_purchase": [(D("50.00"),)],
    }
    got = {name: rows(getattr(clickstream, name)(spark, data)) for name in expected}
    assert got == expected
