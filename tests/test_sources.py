"""Readers, views, writers and session helpers."""

from __future__ import annotations

from bizlens.session import checkpoint_root
from bizlens.sources import read_table, register_views, replace_table
from bizlens.sources.schemas import SCHEMAS


def test_views_read_with_declared_schemas(spark, sf0001):
    names = register_views(spark, sf0001, ["diner_menu", "web_events"])
    assert names == ["diner_menu", "web_events"]
    got = spark.sql("SELECT COUNT(*) AS n FROM diner_menu").first()["n"]
    assert got == read_table(spark, sf0001, "diner_menu").count()
    assert spark.table("web_events").schema == SCHEMAS["web_events"]


def test_replace_table_overwrites(spark, scratch):
    path = f"{scratch}/replace-check"
    replace_table(spark.range(5).withColumnRenamed("id", "x"), path)
    again = replace_table(spark.range(3).withColumnRenamed("id", "x"), path)
    assert again.count() == 3


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark)
