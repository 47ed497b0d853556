"""Reports with a method of their own, on small invented tables with rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from bizlens.operators.markov import removal_effects
from bizlens.plans import clickstream, ledger, sales, subscriptions
from tests.tables import rows, write_tables

D = dt.date


def test_survival_counts_open_stays(spark):
    plans = [
        (1, 0, D(2022, 12, 1)), (1, 1, D(2022, 12, 11)), (1, 4, D(2022, 12, 16)), (1, 2, D(2022, 12, 20)),  # left after 5 days
        (2, 2, D(2022, 12, 21)),  # still there after 10 days
        (3, 1, D(2022, 12, 1)), (3, 4, D(2022, 12, 1)), (3, 3, D(2022, 12, 2)), (3, 4, D(2022, 12, 22)),  # left after 20 days
        (4, 1, D(2022, 12, 1)), (4, 3, D(2022, 12, 3)), (4, 4, D(2022, 12, 6)), (4, 4, D(2022, 12, 6)),  # left after 5 days
        (5, 0, D(2022, 12, 1)), (5, 4, D(2022, 12, 8)), (6, 1, D(2023, 1, 1)),  # never paid in time
    ]
    found = rows(subscriptions.subs_survival(spark, write_tables(spark, {"plan_changes": plans})))
    assert found == [(5, 4, 2, 0.5), (20, 1, 1, 0.0)]


def test_revenue_movements(spark):
    plans = [
        (1, 0, D(2022, 9, 1)), (1, 1, D(2022, 9, 8)), (1, 2, D(2022, 10, 5)), (1, 4, D(2022, 11, 1)), (1, 3, D(2022, 12, 31)),
        (2, 2, D(2022, 10, 2)), (2, 1, D(2022, 12, 1)), (2, 1, D(2022, 12, 1)), (3, 1, D(2022, 11, 3)), (3, 4, D(2022, 11, 9)),
    ]
    found = [tuple(map(str, r[1:])) for r in rows(subscriptions.subs_revenue_movements(spark, write_tables(spark, {"plan_changes": plans})))]
    assert found == [
        ("0.00", "9.90", "0.00", "0.00", "0.00", "0.00", "9.90"),
        ("9.90", "19.90", "0.00", "10.00", "0.00", "0.00", "39.80"),
        ("39.80", "0.00", "0.00", "0.00", "0.00", "19.90", "19.90"),
        ("19.90", "0.00", "16.58", "0.00", "10.00", "0.00", "26.48"),
    ]


def test_money_leaves_oldest_first(spark):
    txns = [
        (1, D(2021, 1, 1), "deposit", 100), (1, D(2021, 1, 11), "deposit", 50), (1, D(2021, 1, 21), "purchase", 80),
        (1, D(2021, 1, 31), "withdrawal", 40), (1, D(2021, 2, 10), "withdrawal", 100), (1, D(2021, 3, 1), "deposit", 70), (1, D(2021, 3, 1), "purchase", 10),
        (2, D(2021, 1, 5), "purchase", None), (2, D(2021, 1, 5), "deposit", 5), (3, D(2021, 1, 5), "purchase", 7),
    ]
    found = rows(ledger.ledger_money_age(spark, write_tables(spark, {"account_txns": txns})))
    assert found == [
        (1, D(2021, 1, 1), 120, 0, (80 * 20 + 20 * 30 + 20 * 20) / 120),
        (1, D(2021, 2, 1), 100, 70, 30.0),  # 30 left of the second deposit; 70 were deposited later
        (1, D(2021, 3, 1), 10, 10, None),  # nothing of the new deposit is left
        (3, D(2021, 1, 1), 7, 7, None),
    ]


def test_sales_levels_sum_to_the_grand_total(spark):
    week = [("1/6/20", r, p, "C1", t, n, s) for r, p, t, n, s in [("ASIA", "Retail", "New", 3, 100), ("ASIA", "Shopify", "New", 0, 5), ("USA", "Retail", "Guest", 4, 11)]]
    found = {r[:3]: r[3:] for r in map(tuple, sales.sales_by_level(spark, write_tables(spark, {"weekly_sales": week})).collect())}
    assert found[None, None, None] == (7, 116, Decimal("16.57")) and found["ASIA", None, None] == (3, 105, Decimal("35.00"))
    assert found["ASIA", "Shopify", "New"] == (0, 5, None)
    for chosen in itertools.product([0, 1], repeat=3):
        assert sum(v[1] for k, v in found.items() if tuple(int(x is not None) for x in k) == chosen) == 116


def test_change_effect_equals_least_squares(spark):
    rng, week, expected = random.Random(1), [], {}
    monday = lambda year, number: dt.date.fromisocalendar(year, number, 1)
    for region, years in {"ASIA": (2018, 2019, 2020), "USA": (2018, 2020), "OCEANIA": (2020,)}.items():
        seen = [(y, w) for y in years for w in range(13, 37) if rng.random() < 0.9]
        figures = [rng.randrange(1000, 9000) for _ in seen]
        for (y, w), n in zip(seen, figures):
            d = monday(y, w)
            week.append((f"{d.day}/{d.month}/{d.year % 100}", region, "Retail", "C1", "New", 1, n))
        matrix = np.array([[y == 2020 and w >= 25, *(y == k for k in years), *(w == k for k in range(13, 37))] for y, w in seen], float)
        if len(years) > 1:
            effect = np.linalg.lstsq(matrix, np.array(figures, float))[0][0]
            mean = np.mean([n for (y, w), n in zip(seen, figures) if y == 2020 and w >= 25])
            expected[region] = (len(seen), effect, 100 * effect / (mean - effect))
        else:
            expected[region] = (len(seen), None, None)
    found = {r[0]: r[1:] for r in map(tuple, sales.sales_change_effect(spark, write_tables(spark, {"weekly_sales": week})).collect())}
    assert found == {k: tuple(v and pytest.approx(v, rel=1e-8) for v in values) for k, values in expected.items()}


PAGES = [(1, "Home", None, None), (3, "Rake", "Tools", 1), (12, "Checkout", None, None)]


def events(paths: dict[str, list[tuple[int, int | None, int]]]) -> list[tuple]:
    """Events (sequence number, page, type) of every visit."""
    time = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(v, "c", page, kind, n, time) for v, steps in paths.items() for n, page, kind in steps]


def test_touchpoint_effects(spark):
    paths = {
        "a": [(1, 1, 1), (2, 3, 1), (3, 3, 2), (4, 12, 1), (5, 12, 3), (6, 1, 1)],  # Home, Rake, Checkout, buys
        "b": [(1, 1, 1), (1, 1, 1), (2, 99, 1), (3, 1, 5)],  # Home, ad click, leaves
        "c": [(1, 3, 3)],  # buys at once
        "d": [(1, None, 4), (2, 3, 1), (3, 12, 1)],  # ad impression, Rake, Checkout, leaves
    }
    found = {r[0]: r[1:] for r in rows(clickstream.click_touchpoint_effect(spark, write_tables(spark, {"web_events": events(paths), "page_hierarchy": PAGES})))}
    # Of four visits one buys at once. Checkout leads to half a purchase, Rake always leads there, and half of Home's visits reach Rake.
    assert {k: v[0] for k, v in found.items()} == {"Home": 2, "Rake": 2, "Checkout": 2, "ad click": 1, "ad impression": 1}
    assert {k: round(v[1], 9) for k, v in found.items()} == {"Home": 0.25, "Rake": 0.5, "Checkout": 0.5, "ad click": 0.0, "ad impression": 0.25}


def test_removal_effects_equal_chains_without_the_step():
    rng = random.Random(4)
    steps = "abcde"
    moves = [(s, t, False, rng.randrange(1, 9)) for s in [None, *steps] for t in steps] + [(s, None, good, rng.randrange(1, 9)) for s in steps for good in (True, False)]

    def bought(without: str | None) -> float:
        share = dict.fromkeys([None, *steps], 0.0)
        for _ in range(3000):
            totals, new = Counter(), Counter()
            for s, t, good, n in moves:
                totals[s] += n
                new[s] += n * (good if t is None else 0 if t == without else share[t])
            share = {s: new[s] / totals[s] for s in share}
        return share[None]

    found = removal_effects(moves)
    assert found == {s: pytest.approx(1 - bought(s) / bought(None)) for s in steps}
    assert removal_effects([(None, "a", False, 2), ("a", None, False, 2)]) == {"a": None}


def test_frequent_paths_equal_brute_force(spark):
    rng = random.Random(7)
    names = {1: "Home", 3: "Rake", 12: "Checkout"}
    paths = {f"v{i}": [(rng.randrange(6), rng.choice([1, 3, 12, 99]), rng.choice([1, 1, 1, 2])) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    count: Counter = Counter()
    for steps in paths.values():
        views = sorted({(n, names[p]) for n, p, kind in steps if kind == 1 and p in names})
        held = {
            tuple(name for _, name in some)
            for size in range(2, len(views) + 1)
            for some in itertools.combinations(views, size)
            if all(a[0] < b[0] for a, b in zip(some, some[1:]))
        }
        count.update(held)
    expected = sorted((" > ".join(path), len(path), n) for path, n in count.items() if n >= 3)
    data = write_tables(spark, {"web_events": events(paths), "page_hierarchy": PAGES})
    assert rows(clickstream.click_frequent_paths(spark, data, min_share=0.05)) == expected and len(expected) > 8
