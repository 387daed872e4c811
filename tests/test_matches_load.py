"""Match loading precedence, parent seeding and the results listing cutoff, on pages built here.

All pages and rows are made up for the tests (invented teams, hosts and ids).
"""

from __future__ import annotations

import datetime as dt
import tempfile

from arenaflow.operators import worklist as W
from arenaflow.plans import integrity
from arenaflow.plans.worklists import results_listing_state
from tests.test_extraction import LATER, T0, pages, result_row, results_page, schedule_page, upcoming

MATCH_DDL = (
    "match_id bigint, date string, timestamp bigint, team1_id bigint, team2_id bigint, team1_name string, "
    "team2_name string, team1_score bigint, team2_score bigint, winner_id bigint, format string, event_id bigint, "
    "event_name string, lan bigint, stars bigint, status string, source_url string, scraped_at string"
)


def test_seed_parents(spark):
    matches = spark.createDataFrame([(1,) + (None,) * 17], MATCH_DDL)
    maps = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (None, 1)], "match_id bigint, map_number bigint")
    boards = spark.createDataFrame([(3,), (2,)], "match_id bigint")
    got = {r["match_id"]: r for r in integrity.seed_parents(matches, [maps, boards], "https://arena-stats.example").collect()}
    assert set(got) == {2, 3}
    assert got[2]["status"] == "completed" and got[2]["source_url"] == "https://arena-stats.example/matches/2/match"
    assert got[3]["team1_name"] is None and got[3]["scraped_at"] is not None


def _cutoff(spark, rows):
    return W.listing_cutoff(results_listing_state(pages(spark, rows))).first().asDict()


def _results(n):
    return results_page(("1700000000000", [result_row(500 + i, "A", "B", 1, 0) for i in range(n)]))


def test_listing_cutoff_at_first_empty_page(spark):
    got = _cutoff(spark, [
        ("/results?offset=0", _results(2), T0, 200),
        ("/results?offset=100", _results(1), T0, 200),
        ("/results?offset=200", None, T0, 200),
        ("/results?offset=300", _results(1), T0, 200),
        ("/results?offset=400", _results(1), T0, 200),
        ("/results?offset=400", _results(0), LATER, 200),  # the latest capture is empty
        ("/results?offset=500", _results(3), T0, 200),
    ])
    assert got == {"cutoff_offset": 400, "pages_with_rows": 3, "last_offset": 300}


def test_listing_cutoff_after_five_failures(spark):
    got = _cutoff(spark, [
        ("/results?offset=0", _results(1), T0, 200),
        ("/results?offset=200", None, T0, 200),
        ("/results?offset=300", _results(1), T0, 503),
        ("/results?offset=500", "<html><head><title>Attention Required!</title></head></html>", T0, 200),
        ("/results?offset=600", _results(1), T0, 200),
    ])
    # 100 and 400 were never captured; 100..500 are five failures in a row.
    assert got == {"cutoff_offset": 500, "pages_with_rows": 1, "last_offset": 0}


def test_listing_without_stop(spark):
    got = _cutoff(spark, [("/results?offset=0", _results(1), T0, 200), ("/results?offset=100", _results(2), T0, 200)])
    assert got == {"cutoff_offset": None, "pages_with_rows": 2, "last_offset": 100}


def test_listing_cutoff_without_results_pages(spark):
    got = _cutoff(spark, [("/matches", schedule_page(upcoming(1, "A", "B")), T0, 200)])
    assert got == {"cutoff_offset": None, "pages_with_rows": 0, "last_offset": None}
