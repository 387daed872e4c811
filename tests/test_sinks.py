"""Exports, the snapshot bundle and publication: what is written reads back exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from arenaflow import schemas
from arenaflow.plans import snapshot as S
from arenaflow.sinks import bundle as B
from arenaflow.sinks import exports as X
from arenaflow.sources.tables import read_table
from tests.conftest import rows_of


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_reads_back_exactly(spark, odd, fmt):
    out = _fresh()
    report = {r["table_name"]: r.asDict() for r in X.export(spark, odd, "all", out, fmt, "2026-07-13").collect()}
    assert sorted(report) == sorted(schemas.WAREHOUSE_TABLES)
    for name, row in report.items():
        table = read_table(spark, odd, name)
        assert row["path"].endswith(f"/{name}_20260713")
        assert row["rows"] == table.count() and row["bytes"] > 0
        reader = X.read_csv if fmt == "csv" else X.read_json
        assert rows_of(reader(spark, row["path"], table.schema)) == rows_of(table), name


def test_csv_keeps_blanks_quotes_and_nulls(spark):
    # Made-up rows: padding blanks, an embedded quote, an empty string, a NULL and non-ASCII text.
    df = spark.createDataFrame(
        [(1, "  padded  ", 'say "hi"', ""), (2, None, "Ünïcødé, comma", None)],
        "id bigint, a string, b string, c string",
    )
    path = f"{_fresh()}/t"
    X.write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and "  padded  " in text and '""' in text
    assert rows_of(X.read_csv(spark, path, df.schema)) == rows_of(df)


def test_unknown_table_fails(spark, odd):
    with pytest.raises(ValueError):
        X.export(spark, odd, "no_such_table", _fresh(), "csv")


def test_bundle_and_publication(spark, sf001):
    out, target = _fresh(), _fresh()
    manifest = B.write_bundle(spark, read_table(spark, sf001, "matches"), out, "arena", "Some Game", "2026-07-13").first()
    snap = S.snapshot(read_table(spark, sf001, "matches"), "arena", S.config.as_date("2026-07-13"))
    assert manifest["record_count"] == snap.count()
    assert manifest["columns"] == S.SNAPSHOT_COLUMNS and manifest["schema_version"] == "1.0"
    assert set(manifest["files"]) == {"json", "csv", "parquet"}
    quality = S.snapshot_quality(read_table(spark, sf001, "matches"), S.config.as_date("2026-07-13")).first().asDict()
    assert manifest["stats"].asDict() == quality
    for fmt, name in B.FILES.items():
        assert rows_of(B._read_format(spark, fmt, f"{out}/{name}")) == rows_of(snap), fmt
    published = {r["format"]: r for r in B.publish(spark, out, target).collect()}
    assert set(published) == {"json", "csv", "parquet"}
    assert all(r["ok"] and r["rows"] == manifest["record_count"] for r in published.values())


def test_publish_refuses_incomplete_bundle(spark):
    with pytest.raises(FileNotFoundError):
        B.publish(spark, _fresh(), _fresh())


def test_publication_is_replaced_whole_or_not_at_all(spark, sf0001):
    matches = read_table(spark, sf0001, "matches")
    first, second, target = _fresh(), _fresh(), _fresh()
    B.write_bundle(spark, matches, first)
    B.write_bundle(spark, matches.limit(5), second)
    before = {r["format"]: r for r in B.publish(spark, first, target).collect()}
    old = B.read_manifest(spark, target).first()

    B._retract(spark, second)  # as a write that broke off leaves it
    with pytest.raises(FileNotFoundError):
        B.publish(spark, second, target)
    assert B.read_manifest(spark, target).first() == old

    B.write_bundle(spark, matches.limit(5), second)
    after = {r["format"]: r for r in B.publish(spark, second, target).collect()}
    assert all(r["ok"] for r in after.values()) and after["csv"]["rows"] <= 5 < before["csv"]["rows"]
    # Readers of the old manifest still find the old data whole.
    assert B._read_format(spark, "json", f"{target}/{old['files']['json']}").count() == old["record_count"]


def test_a_long_csv_table_gets_many_files(spark, monkeypatch):
    monkeypatch.setattr(X, "CSV_FILE_ROWS", 2)
    df = spark.createDataFrame([(i, f"line {i}\nnext") for i in range(5)], "id bigint, a string").coalesce(1)
    path = _fresh() + "/t"
    X.write_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert rows_of(X.read_csv(spark, path, df.schema)) == rows_of(df)
