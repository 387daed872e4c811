"""Warehouse access: named scans, projections, missing tables and parameterised SQL."""

from __future__ import annotations

import tempfile

import pytest

from arenaflow import schemas
from arenaflow.sources.tables import table_scan, warehouse_sql


def test_unknown_table_or_column_is_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        table_scan(spark, sf0001, "no_such_table")
    with pytest.raises(ValueError):
        table_scan(spark, sf0001, "matches", ["match_id", "no_such_column"])


def test_table_not_written_yet_is_empty_and_typed(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = table_scan(spark, empty, "player_career_stats")
    assert df.count() == 0
    assert df.schema.simpleString() == schemas.schema("player_career_stats").simpleString()


def test_projection_keeps_the_given_order(spark, sf0001):
    df = table_scan(spark, sf0001, "matches", ["status", "match_id"])
    assert df.columns == ["status", "match_id"]


def test_sql_parameters_are_bound(spark, sf0001):
    n = warehouse_sql(spark, sf0001, "SELECT count(*) AS n FROM wh_matches WHERE stars >= ?", [0]).first()["n"]
    assert n == table_scan(spark, sf0001, "matches").count()
    none = warehouse_sql(spark, sf0001, "SELECT count(*) AS n FROM wh_matches WHERE match_id = :id", {"id": -1}).first()["n"]
    assert none == 0
