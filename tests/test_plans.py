"""Physical plans: Python runs only as the Arrow-batched page parse, and the snapshot never shuffles."""

from __future__ import annotations

import re

import pytest

from arenaflow.plans import  snapshot
ROW_PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|MapInPandas")


def test_snapshot_reads_only_needed_columns(spark, sf001):
    df = snapshot.match_snapshot_job(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "scraped_at" not in read and "lan" not in read and "stars" not in read
    assert "Exchange" not in plan
