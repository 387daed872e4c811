"""Extraction jobs that take a specification, or report single fields, on made-up pages written to a folder."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from arenaflow import schemas
from arenaflow.operators import dom, extract
from arenaflow.operators import tables as T
from arenaflow.operators.extract import Field, RecordSpec
from arenaflow.plans import extraction, ingest

DAY = dt.datetime(2026, 1, 5)


def table(headers, *rows):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f"<table class='stats-table'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


PLAYER = "<a href='/stats/players/6/ann'>ann</a>"
MAPS = "<div class='maps'><div class='mapholder'><div class='mapname'>Yard</div><div class='results'><div class='results-team-score'>13</div>" \
    "<div class='results-team-score'>9</div></div><a href='/stats/matches/mapstatsid/1/m'>stats</a></div></div>"
PAGES = {
    "/stats/matches/mapstatsid/1/m": table(["Player", "K (hs)", "D", "?", "Rating"], [PLAYER, "1,015 (7)", "10", "", "1.2"])
    + table(["Player", "HS", "D"], [PLAYER, "7 (53.8%)", "11"]),
    "/stats/players/6/ann": "<div class='stats-row'><span>Maps</span><span>3</span></div>"
    "<div class='stats-row'><span>First deaths</span><span>4</span></div><div class='stats-row'><span>maps</span><span>1,200</span></div>",
    "/player/6/ann": "<span class='playerAge'>24 years (14 March 2001)</span><p class='retired'>x</p>",
    "/team/5/five": "<div class='squad-member'><a href='/player/6/a'>a</a></div><div class='squad-member coach'><a href='/player/7/b'>b</a></div>",
    "/events/9/cup": "<div class='placements'><div class='placement'><div class='placement-text'>5-8th</div></div></div>"
    "<span class='event-date'>2026-01-02 to 2026-01-09</span>",
    "/matches/3/a-vs-b": MAPS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pages"))
    rows = [(path, html, DAY, 200) for path, html in PAGES.items()]
    spark.createDataFrame(rows, schemas.TABLE_DDL["raw_pages"]).write.parquet(f"{root}/raw_pages.parquet")
    return root


def test_table_columns_are_typed_by_specification(spark, folder):
    got = extraction.extract_header_table_job(spark, folder).orderBy("ordinal").collect()
    assert [(r["table_no"], r["kills"], r["deaths"], r["rating"], r["kast"]) for r in got] == [(0, 1015, 10, 1.2, None), (1, None, 11, None, None)]
    columns = {"name": T.Col(("nobody",), 0), "last": T.Col(("nothing",), "last", kind="float")}
    got = extraction.extract_header_table_job(spark, folder, ["scoreboard"], columns).orderBy("ordinal").collect()
    assert [(r["name"], r["last"]) for r in got] == [("ann", 1.2), ("ann", 11.0)]


def test_labels_are_pivoted_to_one_row_per_page(spark, folder):
    (row,) = extraction.extract_label_values_job(spark, folder).collect()
    assert (row["maps_played"], row["opening_deaths"], row["wins"]) == (1200, 4, None)


def test_single_fields(spark, folder):
    headshots = {(r["cell"], r["count"], r["percent"]) for r in extraction.split_count_percent_job(spark, folder).collect()}
    assert headshots == {("1,015 (7)", 7, None), ("7 (53.8%)", 7, 53.8)}
    texts = {r["source"]: r for r in extraction.extract_text_fields_job(spark, folder).collect()}
    assert (texts["player"]["age"], texts["player"]["birth_date"], texts["placement"]["placement"]) == (24, "14 March 2001", 5)
    assert (texts["date_range"]["date_start"], texts["date_range"]["date_end"]) == ("2026-01-02", "2026-01-09")
    flags = {(r["url"], r["flag"], r["value"]) for r in extraction.keyword_flags_job(spark, folder).collect()}
    assert flags == {("/player/6/ann", "is_retired", 1), ("/team/5/five", "is_active", 1), ("/team/5/five", "is_coach", 1)}


def test_records_by_selector(spark, folder):
    spec = RecordSpec(rows="div.squad-member", fields={"player": Field("a"), "classes": Field(None, attr="class")})
    got = {(r["kind"], r["player"], r["classes"]) for r in extraction.extract_records_job(spark, folder, spec).collect()}
    assert got == {("team", "a", "squad-member"), ("team", "b", "squad-member coach")}


def test_chosen_matches_are_loaded_again_by_either_form_of_their_url(spark, folder, tmp_path):
    urls = spark.createDataFrame([("https://stats.example/matches/3/a-vs-b",)], "url string")
    got = {r["table_name"]: r for r in ingest.ingest_matches(spark, folder, urls, out=str(tmp_path)).collect()}
    assert {name: r["rows"] for name, r in got.items()} == {
        "matches": 1, "map_results": 1, "scoreboard_links": 1, "player_match_stats": 1
    }
    (board,) = spark.read.parquet(got["player_match_stats"]["path"]).collect()
    assert (board["match_id"], board["map_name"], board["player_id"]) == (3, "Yard", 6)


def test_each_page_is_parsed_once(spark, folder):
    jobs = [
        extraction.extract_team_maps_job, extraction.extract_player_events_job, extraction.extract_player_maps_job,
        extraction.infer_ranks_job, extraction.extract_player_rankings_job, extraction.extract_team_stats_job,
        extraction.extract_header_table_job, extraction.extract_label_values_job,
    ]
    for job in jobs:
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow") == 1, job.__name__
    # Match pages and scoreboards, and player and team pages.
    for job in (extraction.extract_scoreboards_job, extraction.keyword_flags_job):
        assert job(spark, folder)._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2
    # Rows that are used several times are written once.
    for job in (extraction.extract_rosters_job, extraction.roster_history_job):
        assert "MapInArrow" not in job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_handed_on_before_all_pages_of_a_batch_are_read(monkeypatch):
    htmls = [None, *[f"<a href='/{i}'>{i}</a>" for i in range(9)], "", None]
    pages = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(len(htmls))], "html": pa.array(htmls, pa.string())})
    monkeypatch.setattr(extract, "PIECE_BYTES", 40)  # two of these pages
    found = list(extract._batches(extraction.LINKS, iter([pages, pages.slice(0, 0)]), ("url",)))
    assert max(b.num_rows for b in found) == 2
    assert [r for b in found for r in b.to_pylist()] == [
        {"url": str(i + 1), "ordinal": 0, "text": str(i), "href": f"/{i}"} for i in range(9)
    ]


def test_workers_get_a_few_long_pages_at_a_time(spark, monkeypatch):
    def batch_sizes(extractor, batches, keep):
        schema = pa.schema({"url": pa.string(), "ordinal": pa.int64(), "text": pa.string(), "href": pa.string()})
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"url": "", "ordinal": batch.num_rows}], schema)

    monkeypatch.setattr(extract, "_batches", batch_sizes)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages = spark.range(0, 60, 1, 1).selectExpr("string(id) AS url", "repeat('<p>', 30000) AS html")
    sizes = [r.ordinal for r in extract.extract(pages, extraction.LINKS, keep=("url",)).collect()]
    assert sum(sizes) == 60
    assert max(sizes) <= 12  # about a megabyte


def test_elements_below_another_one_are_known_without_a_search():
    # Made-up untidy markup: open cells, a stray end tag, elements without content and one left open.
    page = dom.parse("<div><p>a<br>b<table><tr><td>1<td><i>2</b><tr><td>3</table><img/>c</div><ul><li>x<li>y")

    def below(node):
        return [n for child in node.element_children() for n in (child, *below(child))]

    assert len(page.iter()) == 14
    for node in (page, *page.iter()):
        assert node.iter() == below(node)
