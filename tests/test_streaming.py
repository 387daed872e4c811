"""Streaming refresh: stopped and resumed over files arriving in parts, it equals the one-shot merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from arenaflow.operators import merge as G
from arenaflow.sources.tables import read_table
from arenaflow.streaming import refresh as R
from tests.conftest import rows_of


def test_stream_resumes_and_equals_batch_merge(spark, sf001):
    stored = read_table(spark, sf001, "matches")
    updates = read_table(spark, sf001, "match_updates")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{folder}/updates", f"{folder}/out"
    half = (F.abs(F.hash("page_url", "ordinal")) % 2) == 0
    updates.where(half).repartition(3).write.parquet(source)
    R.run_refresh_stream(spark, stored, source, out, max_files_per_trigger=1)
    assert len(R.committed_versions(spark, f"{out}/matches")) == 3
    # The rest arrives after the stream stopped; the same checkpoint resumes where it ended.
    updates.where(~half).repartition(2).write.mode("append").parquet(source)
    final = R.run_refresh_stream(spark, stored, source, out, max_files_per_trigger=1)
    assert len(R.committed_versions(spark, f"{out}/matches")) == 5
    assert rows_of(final) == rows_of(G.refresh_matches(stored, updates))
    ledger = spark.read.parquet(f"{out}/ledger/*")
    assert ledger.count() == 5 and os.path.isdir(f"{out}/_checkpoint")


def test_replaying_a_batch_rewrites_the_same_version(spark, sf001):
    stored = read_table(spark, sf001, "matches")
    updates = read_table(spark, sf001, "match_updates")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = R.make_batch_writer(spark, stored, out, "test")
    write(updates, 0)
    once = rows_of(spark.read.parquet(f"{out}/matches/{0:012d}"))
    write(updates, 0)  # as after a failure before the batch was committed
    assert rows_of(spark.read.parquet(f"{out}/matches/{0:012d}")) == once
