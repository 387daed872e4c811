"""The match snapshot and its rules, against reference SQL over the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import snapshot as S
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (S.match_snapshot_job, S.MATCH_SNAPSHOT_SQL),
        (S.normalize_status_job, S.NORMALIZE_STATUS_SQL),
        (S.resolve_winner_job, S.RESOLVE_WINNER_SQL),
        (S.resolve_match_date_job, S.RESOLVE_MATCH_DATE_SQL),
        (S.snapshot_quality_job, S.SNAPSHOT_QUALITY_SQL),
    ],
)
def test_snapshot_jobs_match_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


MATCH_DDL = (
    "match_id bigint, date string, timestamp bigint, team1_id bigint, team2_id bigint, team1_name string, "
    "team2_name string, team1_score bigint, team2_score bigint, winner_id bigint, format string, event_id bigint, "
    "event_name string, lan bigint, stars bigint, status string, source_url string, scraped_at string"
)


def _match(match_id, **kw):
    base = dict(
        match_id=match_id, date=None, timestamp=None, team1_id=1, team2_id=2, team1_name="A", team2_name="B",
        team1_score=None, team2_score=None, winner_id=None, format="bo3", event_id=None, event_name="E", lan=0,
        stars=0, status=None, source_url="", scraped_at="2026-01-01T00:00:00Z",
    )
    base.update(kw)
    return tuple(base[c.split()[0]] for c in MATCH_DDL.split(", "))


def test_edge_cases(spark):
    rows = [
        _match(1, team1_name="  ", team2_name=None),  # both blank: dropped
        _match(2, team1_name=" ", team2_name="B"),  # one blank: kept
        _match(3, status="Finished"),
        _match(4, status="weird", team1_score=0),
        _match(5, status=None),
        _match(6, date="05/03/2024"),
        _match(7, date="2024-03-05T23:30:00-05:00"),
        _match(8, timestamp=1700000000),
        _match(9, timestamp=1700000000000),
        _match(10, date="1999-12-31", timestamp=1700000000),
        _match(11, timestamp=1400000000),
        _match(12, date="2028-01-01"),
        _match(13, winner_id=2, team1_score=2, team2_score=0),
        _match(14, team1_score=1, team2_score=1),
        _match(15, date="2024-03-05", status="scheduled"),
    ]
    m = spark.createDataFrame(rows, MATCH_DDL)
    snap = {r["match_id"]: r for r in S.snapshot(m, "x", dt.date(2026, 7, 13)).collect()}
    assert "x:1" not in snap and snap["x:2"]["team_a"] is None
    assert snap["x:3"]["status"] == "completed"
    assert snap["x:4"]["status"] == "completed" and snap["x:5"]["status"] == "scheduled"
    assert snap["x:6"]["match_date"] == "2024-03-05" and snap["x:7"]["match_date"] == "2024-03-05"
    assert snap["x:8"]["match_date"] == "2023-11-14" and snap["x:9"]["match_date"] == "2023-11-14"
    assert snap["x:10"]["match_date"] is None and snap["x:11"]["match_date"] is None
    assert snap["x:12"]["match_date"] is None
    assert snap["x:13"]["winner"] == "B" and snap["x:14"]["winner"] is None
    q = S.snapshot_quality(m, dt.date(2026, 7, 13)).first()
    assert q["dropped_no_teams"] == 1 and q["rows_out"] == 14
    assert q["status_mapped"] + q["status_heuristic"] == q["rows_out"]
    assert q["date_status_anomaly"] == 3  # rows 6, 7 and 15: a written date, scheduled, no scores


def test_snapshot_plan_has_no_shuffle_or_python(spark, sf001):
    plan = S.match_snapshot_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_snapshot_reads_only_needed_columns(spark, sf001):
    plan = S.match_snapshot_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "lan:" not in plan and "scraped_at:" not in plan


def test_status_report_columns(spark, sf001):
    df = S.normalize_status_job(spark, sf001)
    assert df.columns == ["match_id", "raw_status", "status", "mapped"]
    assert {r[0] for r in rows_of(df.select("status").distinct())} <= {
        "completed", "live", "scheduled", "canceled", "postponed"
    }
    assert df.where(F.col("mapped").isNull()).count() == 0
