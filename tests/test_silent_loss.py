"""Inputs that must not lose rows: odd paths, markup, links, run-state files. All pages are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenaflow.operators import dom
from arenaflow.plans.ingest import pending_pages
from arenaflow.sources import checkpoints as C
from arenaflow.sources.tables import read_table

T0 = dt.datetime(2025, 1, 2)
PAGES = "url string, html string, fetched_at timestamp, http_status int"


def test_a_table_under_a_file_uri_is_read(spark, sf0001):
    plain = read_table(spark, sf0001, "matches").count()
    assert plain and read_table(spark, f"file:{sf0001}", "matches").count() == plain


def test_markup_after_an_unknown_section_is_kept():
    page = dom.parse("<div>a</div><![foo]><p>b</p>")
    assert dom.select_one(page, "p").text() == "b"


def test_state_files_must_be_json_as_a_whole(spark):
    bodies = ['{"matches": ["1"]} trailing', '{"matches": ["2"], "players": 5}', '{"matches": ["3"']
    files = spark.createDataFrame([(f"run/{i}/state.json", b) for i, b in enumerate(bodies)], "path string, body string")
    assert [tuple(r) for r in C.done_items(files).collect()] == [("matches", "2")]


def test_a_team_page_stays_pending_until_its_roster_is_done(spark):
    pages = spark.createDataFrame([(f"/team/{i}/x", "<p>x</p>", T0, 200) for i in (1, 2)], PAGES)
    body = '{"teams": ["1", "2"], "roster_history": ["2"]}'
    state = spark.createDataFrame([("run/state.json", body)], "path string, body string")
    state = state.withColumn("modified_at", F.lit(dt.datetime(2025, 2, 1)))
    assert [r.url for r in pending_pages(pages, state).collect()] == ["/team/1/x"]
