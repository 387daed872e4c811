"""Rows that fail a guard or a parent check are written to ``rejects`` with a reason, never dropped."""

from __future__ import annotations

import json
import tempfile

from arenaflow import schemas
from arenaflow.plans import integrity, pages


def _rejects(spark, folder):
    return spark.read.parquet(f"{folder}/rejects.parquet")


def test_validation_rejects_carry_reason_and_row(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = integrity.validate_records_job(spark, odd, out=out).collect()
    rejected = sum(r["rows"] for r in report if r["reason"] != "ok")
    rows = _rejects(spark, out).collect()
    assert rejected > 0 and len(rows) == rejected
    assert all(r["reason"] and r["stage"] and isinstance(json.loads(r["record_json"]), dict) for r in rows)
    assert _rejects(spark, out).columns == schemas.columns("rejects")


def test_unusable_captures_are_set_aside_with_a_reason(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    routed = pages.route_pages_job(spark, odd, out=out)
    unusable = routed.where("usable = 0").count()
    reasons = {r["reason"] for r in _rejects(spark, out).collect()}
    assert unusable == _rejects(spark, out).count() > 0
    assert reasons <= {"failed_capture", "challenge_status", "http_error", "challenge_page"}
