"""The four merge policies on a few made-up matches, with the rows that each should give."""

from __future__ import annotations

import datetime as dt

import pytest

from arenaflow import schemas
from arenaflow.operators import merge as G

DAY = "2026-01-0{}T00:00:00Z"


@pytest.fixture(scope="module")
def tables(spark):
    def stored(match, name, status, day):
        return {"match_id": match, "team1_name": name, "event_name": "kept", "status": status, "scraped_at": DAY.format(day)}

    def arriving(match, name, status, day):
        return stored(match, name, status, day) | {
            "event_name": "sent", "fetched_at": dt.datetime(2026, 1, day), "page_url": "/results", "ordinal": day
        }

    old = [stored(1, "untouched", "upcoming", 5), stored(2, "open", "upcoming", 5), stored(3, "done", "completed", 5), stored(4, "newer", "live", 5)]
    new = [
        arriving(2, "first", "completed", 6), arriving(2, None, "completed", 7), arriving(3, "late", "completed", 7),
        arriving(4, "older", "live", 2), arriving(5, "a", "live", 6), arriving(5, "b", "live", 7), arriving(0, "no id", "live", 7),
    ]
    return spark.createDataFrame(old, schemas.schema("matches")), spark.createDataFrame(new, schemas.schema("match_updates"))


@pytest.mark.parametrize("policy, rows", [
    (G.merge_ignore, {1: ("untouched", "kept"), 2: ("open", "kept"), 3: ("done", "kept"), 4: ("newer", "kept"), 5: ("a", "sent")}),
    (G.merge_replace, {1: ("untouched", "kept"), 2: (None, "sent"), 3: ("late", "sent"), 4: ("older", "sent"), 5: ("b", "sent")}),
    (G.merge_upsert, {1: ("untouched", "kept"), 2: (None, "kept"), 3: ("late", "kept"), 4: ("older", "kept"), 5: ("b", None)}),
    (G.refresh_matches, {1: ("untouched", "kept"), 2: ("first", "sent"), 3: ("done", "kept"), 4: ("newer", "kept"), 5: ("b", "sent")}),
])
def test_policy(tables, policy, rows):
    assert {r["match_id"]: (r["team1_name"], r["event_name"]) for r in policy(*tables).collect()} == rows


@pytest.mark.parametrize("policy", [G.merge_ignore, G.merge_replace, G.merge_upsert, G.refresh_matches])
def test_a_small_batch_leaves_the_stored_table_unshuffled(spark, tables, tmp_path, policy):
    tables[0].write.parquet(f"{tmp_path}/matches")
    merged = policy(spark.read.parquet(f"{tmp_path}/matches"), tables[1])
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in plan and plan.count("FileScan") == (1 if policy is G.merge_replace else 2)
