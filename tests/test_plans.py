"""Plan-shape checks over every batch report.

Each report must stay inside the JVM (no Python evaluation nodes), never
plan a Cartesian product or a nested-loop join, and read only the columns
it needs.
"""

from __future__ import annotations

import re
import sys

import pytest

from bizlens import streaming
from bizlens.plans import clickstream
from bizlens.registry import REPORTS

BATCH = sorted(n for n in REPORTS if n not in streaming.__all__)
FORBIDDEN = [
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
    "CartesianProduct", "BroadcastNestedLoopJoin",
]


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, sf0001, monkeypatch, name):
    module = sys.modules[REPORTS[name].__module__]
    if hasattr(module, "replace_table"):  # shows the plan that fills the table, not the one that reads it back
        monkeypatch.setattr(module, "replace_table", lambda rows, *place, **options: rows)
    df = REPORTS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_prune_columns(spark, sf0001):
    df = REPORTS["click_events_by_type"](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"struct<[^>]*>", plan)
    assert any(s == "struct<event_type:int>" for s in schemas), schemas


def test_visit_summary_collects_carts_in_partitions_of_bounded_size(spark, sf0001):
    plan = clickstream.visit_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    collected = [i for i, node in enumerate(plan) if "partial_collect_list" in node]
    below = [next(node for node in plan[i:] if " Exchange " in node or "Scan" in node) for i in collected]
    assert len(below) == 2 and all("REPARTITION_BY_NUM" in node for node in below), below


def test_funnel_fallout_moves_events_once(spark, sf0001):
    plan = clickstream.click_funnel_fallout(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r" Exchange hashpartitioning\(", plan)) == 1, plan
