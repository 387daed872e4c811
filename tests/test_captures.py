"""Captures stored as Parquet, JSON lines or loose HTML files give the same rows. The pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote

from arenaflow import config, schemas
from arenaflow.plans.pages import page_scan_job
from arenaflow.sources import captures
from tests.conftest import rows_of

TAKEN = dt.datetime(2026, 3, 1, 12, 30)
PAGES = {
    "/matches/12/final": "<html><title>Final</title>é \r\n</html>",
    "/results?offset=100&a=b+c": "<p>100%</p>",
    "/player/7/ünal": " ",
}


def test_all_sources_give_equal_rows(spark, tmp_path):
    rows = [(config.DEFAULT_SITE + path, html, TAKEN, 200) for path, html in PAGES.items()]
    stored = spark.createDataFrame(rows, schemas.schema("raw_pages"))
    stored.write.parquet(f"{tmp_path}/raw_pages.parquet")
    stored.write.json(f"{tmp_path}/lines")
    for path, html in PAGES.items():
        file = tmp_path / "loose pages" / (quote(path[1:], safe="/=+") + ".html")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(html.encode())
        seconds = TAKEN.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(file, (seconds, seconds))
    (tmp_path / "loose pages" / "notes.txt").write_text("no page")
    (tmp_path / "loose pages" / "empty.html").touch()

    found = [
        page_scan_job(spark, str(tmp_path)),
        page_scan_job(spark, str(tmp_path), pages=captures.read_json_captures(spark, f"{tmp_path}/lines")),
        page_scan_job(spark, str(tmp_path), pages=captures.read_html_captures(spark, f"{tmp_path}/loose pages/")),
    ]
    assert all(df.dtypes == stored.dtypes for df in found)
    assert rows_of(found[0]) == rows_of(found[1]) == rows_of(found[2]) == rows_of(stored)


def test_broken_json_lines_are_rejected(spark, tmp_path):
    (tmp_path / "pages.json").write_text('{"url": "https://a.example/events", "http_status": 200}\n{"url": \n')
    pages = captures.read_json_captures(spark, str(tmp_path / "pages.json"))
    kept = page_scan_job(spark, str(tmp_path), out=str(tmp_path / "out"), pages=pages).collect()
    assert [r.url for r in kept] == ["https://a.example/events"]
    assert spark.read.parquet(f"{tmp_path}/out/rejects*").count() == 1
