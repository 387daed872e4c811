"""Forecasts: which matches they cover, what they may know, and that they find the better team."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.config import DEFAULT_AS_OF
from arenaflow.plans.forecast import match_forecast, match_forecast_job
from arenaflow.plans.snapshot import MATCH_DATES_SQL
from arenaflow.sources.tables import read_table
from tests.conftest import assert_same

FORECAST_ROWS_SQL = f"""
WITH d AS (SELECT *, CASE WHEN winner_id = team1_id THEN 1 WHEN winner_id = team2_id THEN 0
    WHEN team1_score > team2_score THEN 1 WHEN team2_score > team1_score THEN 0 END AS won
  FROM ({MATCH_DATES_SQL}) WHERE team1_id <> team2_id)
SELECT match_id, match_date, team1_id, team2_id, CASE WHEN norm_status <> 'completed' THEN 'coming'
    WHEN match_date >= DATE '{DEFAULT_AS_OF}' - 365 THEN 'test' ELSE 'train' END AS part,
  CASE WHEN norm_status = 'completed' THEN won END AS team1_won
FROM d WHERE norm_status IN ('scheduled', 'live')
  OR (norm_status = 'completed' AND match_date < DATE '{DEFAULT_AS_OF}' AND won IS NOT NULL)
"""


def loss(rows) -> float:
    return sum(-math.log(r.team1_chance if r.team1_won else 1 - r.team1_chance) for r in rows) / len(rows)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "matches"), read_table(spark, sf001, "world_rankings")


@pytest.fixture(scope="module")
def chances(tables):
    return {r.match_id: r for r in match_forecast(*tables, DEFAULT_AS_OF).collect()}


def test_covers_finished_and_coming_matches(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(match_forecast_job(spark, folder).drop("team1_chance"), folder, FORECAST_ROWS_SQL)


def test_chances_fit_the_past_and_hold_on_the_last_year(chances):
    assert all(0 < r.team1_chance < 1 for r in chances.values())
    assert loss([r for r in chances.values() if r.part == "train"]) < math.log(2)
    assert loss([r for r in chances.values() if r.part == "test"]) <= math.log(2) + 0.05


def test_swapped_seats_turn_the_chance_around(tables, chances):
    matches, rankings = tables
    swap = F.col("match_id") % 3 == 0
    other = {c: c.replace("team1", "team2") if "team1" in c else c.replace("team2", "team1") for c in matches.columns}
    swapped = matches.select("match_id", *[F.when(swap, F.col(other[c])).otherwise(F.col(c)).alias(c) for c in matches.columns[1:]])
    for r in match_forecast(swapped, rankings, DEFAULT_AS_OF).collect():
        before = chances[r.match_id].team1_chance
        assert r.team1_chance == pytest.approx(1 - before if r.match_id % 3 == 0 else before, abs=1e-6)


def test_results_of_the_last_year_change_only_later_chances(tables, chances):
    matches, rankings = tables
    tested = sorted((r for r in chances.values() if r.part == "test"), key=lambda r: r.match_date)
    changed = tested[len(tested) // 2]
    loser = changed.team2_id if changed.team1_won else changed.team1_id
    turned = matches.withColumn("winner_id", F.when(F.col("match_id") == changed.match_id, loser).otherwise(F.col("winner_id")))
    for r in match_forecast(turned, rankings, DEFAULT_AS_OF).collect():
        if r.part != "coming" and r.match_date <= changed.match_date:
            assert r.team1_chance == pytest.approx(chances[r.match_id].team1_chance, abs=1e-9)


def made_up(spark, rows):
    """Matches made up for the test: (match_id, day, team1_id, team2_id, winner_id, status)."""
    found = spark.createDataFrame(rows, "match_id long, date string, team1_id long, team2_id long, winner_id long, status string")
    empty = spark.createDataFrame([], schemas.schema("matches"))
    return empty.unionByName(found, allowMissingColumns=True)


def test_a_team_that_always_wins_is_the_favourite(spark, tables):
    start = dt.date(2024, 1, 1)
    rows = [(i, str(start + dt.timedelta(days=i)), 1 + i % 2, 2 - i % 2, 1, "completed") for i in range(200)]
    rows += [(900, "2026-08-01", 2, 1, None, "scheduled"), (901, None, 7, 8, None, "live")]
    got = {r.match_id: r for r in match_forecast(made_up(spark, rows), tables[1].limit(0), DEFAULT_AS_OF).collect()}
    assert got[900].team1_chance < 0.3
    assert got[901].team1_chance == pytest.approx(0.5) and got[901].match_date is None


def test_without_finished_matches_all_chances_are_even(spark, tables):
    rows = [(1, "2026-08-01", 1, 2, None, "scheduled")]
    got = match_forecast(made_up(spark, rows), tables[1].limit(0), DEFAULT_AS_OF).collect()
    assert [r.team1_chance for r in got] == [0.5]
    assert match_forecast(made_up(spark, rows).limit(0), tables[1].limit(0), DEFAULT_AS_OF).count() == 0
