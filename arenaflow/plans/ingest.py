"""Batch ingestion: captured pages → extraction → validation → parent checks → keyed merges.

One run reads the page corpus, the run-state files and the stored warehouse under ``root`` and writes
a new version of every table it touches under ``out``, parents first. Pages whose item is already
recorded as done are skipped unless they were captured after the state file was written, and so are
captures that the stored ledger lists.

Each page is parsed once, for all tables it feeds. What doesn't get into a table is written to ``rejects`` with a
reason: unusable captures, records that fail a condition, rows without their parent, and pages without any record.
The ledger is written last, so a crash part-way leaves its pages pending and a rerun repeats the same work. Pages
whose rows lack a parent stay pending until the parent is there.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config, schemas
from arenaflow.functions import urls as U
from arenaflow.operators import entity_pages as E
from arenaflow.operators import integrity as I
from arenaflow.operators import match_pages as MP
from arenaflow.operators import merge as G
from arenaflow.operators.extract import kept, unless
from arenaflow.operators.pages import extract_captures, page_kind, read_all_pages, route
from arenaflow.plans.extraction import scoreboard_links
from arenaflow.plans.load_matches import candidate_rows
from arenaflow.session import configure, ensure_checkpoint_dir, new_run_folder, new_run_id, ship_package
from arenaflow.sources import checkpoints as C
from arenaflow.sources.tables import read_table, table_path

# How many tables of one level are loaded at the same time (each is its own chain of Spark jobs).
CONCURRENT_TABLES = 4

REPORT = "table_name string, policy string, rows_before bigint, rows_after bigint, path string"

# Where staged pages that cannot be used are kept, among the page kinds.
UNUSABLE = "unusable"
# Outcome of a page that was read but holds no record to load, and the reason given for it.
EMPTY = "no_rows"

# The done-set stages that read each page kind; a page is finished when all of them are.
STAGES_OF_KIND = {
    "match": ("matches",),
    "scoreboard": ("match_stats",),
    "player": ("players",),
    "player_stats": ("player_stats",),
    "player_events": ("player_stats",),
    "player_maps": ("player_stats",),
    "team": ("teams", "roster_history"),
    "team_maps": ("team_stats",),
    "team_stats": ("team_stats",),
    "event": ("event_detail",),
    "ranking": ("rankings",),
    "top20": ("player_rankings",),
    "news_archive": ("news",),
}


@dataclass(frozen=True)
class Source:
    """What one parse of some page kinds yields. With ``latest`` only the latest capture of each page counts."""

    kinds: tuple[str, ...]
    parse: Callable[[DataFrame, str], DataFrame]
    latest: bool = True


SOURCES = {
    "matches": Source(("results", "schedule"), candidate_rows, latest=False),
    "events": Source(("events_list",), E.event_rows, latest=False),
    "maps": Source(("match",), lambda p, b: MP.match_page_rows(p)),
    "scoreboards": Source(("scoreboard",), lambda p, b: MP.scoreboard_rows(p)),
    "team": Source(("team",), lambda p, b: extract_captures(p, ["team"], E.TEAM_PAGE)),
    "players": Source(("player",), lambda p, b: E.player_rows(p)),
    "team_maps": Source(("team_maps",), lambda p, b: E.team_map_rows(p)),
    "team_stats": Source(("team_stats",), lambda p, b: E.team_stats_rows(p)),
    "careers": Source(("player_stats",), lambda p, b: E.player_career_rows(p)),
    "player_events": Source(("player_events",), lambda p, b: E.player_event_rows(p)),
    "player_maps": Source(("player_maps",), lambda p, b: E.player_map_rows(p)),
    "placements": Source(("event",), lambda p, b: E.placement_rows(p)),
    "rankings": Source(("ranking",), lambda p, b: E.ranking_rows(p)),
    "articles": Source(("top20",), lambda p, b: E.ranked_players(p)),
    "news": Source(("news_archive",), E.news_rows),
}


@dataclass(frozen=True)
class Domain:
    """One warehouse table loaded from pages: its source, how rows are chosen, its merge policy and parent.

    ``rows`` takes the table's own records from its source, each with the ``reason`` it can't be loaded, if any.
    """

    table: str
    source: str
    choose: Callable[..., DataFrame]
    policy: str  # "ignore", "replace", "refresh" (matches) or "reopen" (rows not completed yet are replaced)
    parent: tuple[str, str] | None = None
    # A table loaded earlier in the same run whose rows ``choose`` takes as a further input.
    uses: str | None = None
    rows: Callable[[DataFrame], DataFrame] = lambda records: records

    @property
    def kinds(self) -> tuple[str, ...]:
        return SOURCES[self.source].kinds


def _match_batch(rows: DataFrame) -> DataFrame:
    return kept(rows).select(*schemas.MATCH_COLUMNS, "fetched_at", F.col("url").alias("page_url"), "ordinal")


def _with_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", unless(F.col("match_id") > 0, "missing_id"))


def _team_profiles(records: DataFrame) -> DataFrame:
    return E.team_rows(records.where(F.col("part") == "profile"))


def _memberships(records: DataFrame) -> DataFrame:
    return E.membership_rows(records.where(F.col("part") == "roster"))


DOMAINS: tuple[Domain, ...] = (
    Domain("matches", "matches", _match_batch, "refresh", rows=_with_id),
    Domain("teams", "team", E.choose_teams, "ignore", rows=_team_profiles),
    Domain("players", "players", E.choose_players, "ignore"),
    Domain("tournaments", "events", lambda r: E.first_completed_or_latest(kept(r)), "reopen"),
    Domain("map_results", "maps", MP.choose_map_results, "replace", ("matches", "match_id")),
    Domain("scoreboard_links", "maps", MP.choose_scoreboard_links, "replace"),
    Domain("player_match_stats", "scoreboards", MP.choose_scoreboards, "replace", ("matches", "match_id"), "scoreboard_links"),
    Domain("roster_history", "team", E.roster_of, "replace", ("teams", "team_id"), rows=_memberships),
    Domain("team_map_stats", "team_maps", E.choose_team_maps, "replace", ("teams", "team_id")),
    Domain("team_stats", "team_stats", E.choose_team_stats, "replace", ("teams", "team_id")),
    Domain("player_career_stats", "careers", E.choose_player_career, "replace", ("players", "player_id")),
    Domain("player_event_stats", "player_events", E.choose_player_events, "replace", ("players", "player_id")),
    Domain("player_map_stats", "player_maps", E.choose_player_maps, "replace", ("players", "player_id")),
    Domain("event_teams", "placements", E.choose_placements, "replace", ("tournaments", "event_id")),
    Domain("world_rankings", "rankings", E.choose_team_rankings, "replace"),
    Domain("player_rankings", "articles", E.choose_player_rankings, "replace"),
    Domain("news", "news", E.choose_news, "ignore"),
)


def conform(df: DataFrame, table: str, loaded_at: str) -> DataFrame:
    """Columns of ``table`` in declared order and types; absent columns NULL, ``scraped_at`` = load time."""
    cols = []
    for f in schemas.schema(table).fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "scraped_at":
            cols.append(F.lit(loaded_at).alias("scraped_at"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def finished_pages(checkpoints: DataFrame) -> DataFrame:
    """(kind, item_key, done_at) of pages whose every stage is done; ``done_at`` is when the last one was recorded."""
    states = C.named(checkpoints.where(F.col("modified_at").isNotNull()), C.STATE_FILE).join(
        checkpoints.select("path", "body", "modified_at").distinct(), ["path", "body"]
    )
    done = (
        states.select("modified_at", F.explode(F.from_json("body", "map<string, string>")).alias("stage", "list"))
        .select("stage", "modified_at", F.explode(F.from_json("list", "array<string>")).alias("item_key"))
        .groupBy("stage", "item_key")
        .agg(F.max("modified_at").alias("done_at"))
    )
    kinds: dict[str, list[str]] = {}
    for kind, stages in STAGES_OF_KIND.items():
        for stage in stages:
            kinds.setdefault(stage, []).append(kind)
    kinds_of = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    needed = F.create_map(*[x for k, v in STAGES_OF_KIND.items() for x in (F.lit(k), F.lit(len(v)))])
    per_kind = done.select(F.explode(F.try_element_at(kinds_of, F.col("stage"))).alias("kind"), "item_key", "done_at")
    counted = per_kind.groupBy("kind", "item_key").agg(F.count("*").alias("n"), F.max("done_at").alias("done_at"))
    return counted.where(F.col("n") == F.try_element_at(needed, F.col("kind"))).drop("n")


def loaded_captures(ledger: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """(path, fetched_at) of the captures that every one of ``domains`` reading their page kind has dealt with."""
    readers = Counter(kind for d in domains for kind in d.kinds)
    needed = F.create_map(*[F.lit(x) for item in readers.items() for x in item])
    mine = ledger.where(F.col("outcome").isin("loaded", EMPTY) & F.col("stage").isin(*[d.table for d in domains]))
    captures = mine.groupBy(U.site_path(F.col("item_key")).alias("path"), "fetched_at").agg(
        F.countDistinct("stage").alias("n")
    )
    return captures.where(F.col("n") >= F.try_element_at(needed, page_kind(F.col("path")))).drop("n")


def pending_pages(pages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Pages not covered by the done sets of all their stages, or captured after they were marked done."""
    covered = route(pages).join(finished_pages(checkpoints), ["kind", "item_key"], "left")
    skip = F.col("done_at").isNotNull() & (F.col("fetched_at") <= F.col("done_at"))
    return covered.where(~skip).select(*pages.columns)


def new_captures(pages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Captures still to be read: not ``loaded`` themselves and, where only a page's latest capture counts, newer."""
    latest_only = [kind for source in SOURCES.values() if source.latest for kind in source.kinds]
    path = U.site_path(pages["url"])
    older = (pages["fetched_at"] < loaded["fetched_at"]) & page_kind(loaded["path"]).isin(*latest_only)
    known = (pages["fetched_at"] == loaded["fetched_at"]) | older
    return pages.join(loaded, (path == loaded["path"]) & known, "left_anti")


def settled(d: Domain, pages: DataFrame, refused: DataFrame, links: DataFrame | None) -> DataFrame:
    """Pages that need no second load for this table: none of their rows waits for a parent.

    A page is named by its parent's id. Scoreboards (``links`` given) are named by their own id instead, and
    those without a link to a match wait for one.
    """
    waiting = refused.select(F.col(d.parent[1]).cast("string").alias("_id")).distinct()
    if links is None:
        return pages.join(waiting, F.col("item_key") == F.col("_id"), "left_anti")
    ready = links.join(waiting, F.col("match_id").cast("string") == F.col("_id"), "left_anti")
    ready = ready.select(F.col("mapstats_id").cast("string").alias("_board")).distinct()
    boards = F.col("kind") == "scoreboard"
    return pages.where(~boards).unionByName(
        pages.where(boards).join(ready, F.col("item_key") == F.col("_board"), "left_semi")
    )


def stage_pages(work: DataFrame, path: str) -> DataFrame:
    """Route the pending pages once and keep them partitioned by page kind, unusable ones apart and without HTML.

    Each domain then reads only the partitions of its own kinds, so the page corpus is read in full
    once per run instead of once per table, and the ledger is built without touching the HTML.
    """
    usable = F.col("usable") == 1
    routed = route(work).select(
        "url", F.when(usable, F.col("html")).alias("html"), "fetched_at", "http_status", "item_key", "reason",
        F.when(usable, F.col("kind")).otherwise(F.lit(UNUSABLE)).alias("kind"),
    )
    routed.write.mode("overwrite").partitionBy("kind").parquet(path)
    return work.sparkSession.read.schema(routed.schema).parquet(path)


def empty_pages(pages: DataFrame, source: Source, records: Sequence[DataFrame]) -> DataFrame:
    """(url, fetched_at) of the captures of a source that count but have no record that could be loaded."""
    read = pages.where(F.col("kind").isin(*source.kinds)).select("url", "fetched_at", U.site_path(F.col("url")).alias("path"))
    if source.latest:
        last = read.groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
        read = read.join(last, ["path", "fetched_at"], "left_semi")
    passing = reduce(DataFrame.unionByName, [kept(r).select("url", "fetched_at") for r in records])
    return read.select("url", "fetched_at").distinct().join(passing, ["url", "fetched_at"], "left_anti")


class WholeTables:
    """Stored tables as one folder each; a merge writes the whole table anew below ``out``."""

    def __init__(self, spark: SparkSession, stored: str, out: str):
        self.spark, self.stored, self.out = spark, stored, out

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.stored, name)

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows that a merge with ``rows`` has to see."""
        return self.read(name)

    def save(self, name: str, merged: DataFrame) -> tuple[DataFrame, str]:
        """Write what :meth:`near` gave after the merge; returns the whole table and its place."""
        path = table_path(self.out, name)
        merged.write.mode("overwrite").parquet(path)
        return read_table(self.spark, self.out, name), path

    def close(self, ledger: DataFrame) -> None:
        """Record the pages of this load, after everything else has been written."""
        self.read("ledger").unionByName(ledger).write.mode("overwrite").parquet(table_path(self.out, "ledger"))


def ingest_batch(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    domains: Sequence[str] | None = None,
    base: str = config.DEFAULT_SITE,
    skip_done: bool = True,
    pages: DataFrame | None = None,
    tables: WholeTables | None = None,
) -> DataFrame:
    """Load all (or the chosen) domains and return per-table row counts before and after.

    ``tables`` reads and writes the warehouse tables; by default they lie beside the pages in ``root``, and their new
    versions are written whole below ``out``.
    """
    configure(spark)
    out = (out or new_run_folder(spark, "ingest")).rstrip("/")
    tables = tables or WholeTables(spark, root, out)
    run_id = new_run_id()
    loaded_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    checkpoints = read_table(spark, root, "checkpoints")
    all_pages = pages if pages is not None else read_all_pages(spark, root)
    chosen = [d for d in DOMAINS if domains is None or d.table in domains]
    work = all_pages
    if skip_done:
        work = new_captures(pending_pages(all_pages, checkpoints), loaded_captures(tables.read("ledger"), chosen))
    staged = stage_pages(work, f"{out}/staged_pages")
    current: dict[str, DataFrame] = {}
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    def parse(name: str) -> tuple[str, dict[str, DataFrame], DataFrame]:
        """The records of each table that a source feeds, and its pages without any. Kept, so that no page is parsed again."""
        source = SOURCES[name]
        mine = staged.where(F.col("kind").isin(*source.kinds)).select(*all_pages.columns)
        records = source.parse(mine, base).checkpoint()
        rows = {d.table: d.rows(records) for d in DOMAINS if d.source == name}
        rows = {table: r if "reason" in r.columns else r.withColumn("reason", F.lit(None).cast("string")) for table, r in rows.items()}
        return name, rows, empty_pages(staged, source, list(rows.values())).checkpoint()

    def table(name: str) -> DataFrame:
        return current[name] if name in current else tables.read(name)

    def load(d: Domain) -> tuple:
        records = parsed[d.source][d.table]
        mine = staged.where(F.col("kind").isin(*d.kinds))
        links = scoreboard_links(checkpoints, table(d.uses), base) if d.uses else None
        incoming = d.choose(records, links) if d.uses else d.choose(records)
        refused, settled_pages = [], mine
        rejected = records.where(F.col("reason").isNotNull())
        refused.append(I.as_rejects(rejected, run_id, d.table, F.col("reason"), F.col("url")))
        if d.policy == "refresh":
            # One row per key, used by several joins: computed once and kept in the shared checkpoint folder.
            rows = G.refresh_candidates(incoming).checkpoint()
            stored = tables.near(d.table, rows)
            merged = G.apply_candidates(stored, rows)
        else:
            rows = conform(incoming, d.table, loaded_at)
            if d.parent is not None:
                parent, column = d.parent
                rows, waiting = I.check_parent(rows, column, table(parent), column)
                settled_pages = settled(d, mine, waiting, links)
                refused.append(I.as_rejects(waiting, run_id, d.table, f"missing_parent:{parent}.{column}"))
            keys = list(schemas.NATURAL_KEYS[d.table])
            stored = tables.near(d.table, rows)
            if d.policy == "reopen":
                merged = G.refresh_rows(stored, rows, keys, closed="is_completed")
            else:
                merged = (G.ignore_rows if d.policy == "ignore" else G.replace_rows)(stored, rows, keys)
        before = tables.read(d.table).count()
        written, path = tables.save(d.table, merged)
        without = empty[d.source].withColumn("outcome", F.lit(EMPTY))
        ledger = settled_pages.join(without, ["url", "fetched_at"], "left").select(
            F.lit(run_id).alias("run_id"),
            F.lit(d.table).alias("stage"),
            F.col("url").alias("item_key"),
            "fetched_at",
            F.coalesce("outcome", F.lit("loaded")).alias("outcome"),
            F.lit(None).cast("bigint").alias("rows_written"),
        )
        return d.table, written, refused, ledger, (d.table, d.policy, before, written.count(), path)

    # Parents first; the tables of one level do not depend on each other, so their (often small)
    # jobs run concurrently and keep the cluster busy.
    levels = [[d for d in chosen if d.parent is None], [d for d in chosen if d.parent is not None]]
    results = []
    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        read = list(pool.map(parse, sorted({d.source for d in chosen})))
        parsed = {name: rows for name, rows, _ in read}
        empty = {name: without for name, _, without in read}
        for level in levels:
            for name, written, refused, ledger, counts in pool.map(load, level):
                current[name] = written
                results.append((refused, ledger, counts))
    unusable = staged.where(F.col("kind") == UNUSABLE).select("url", "fetched_at", "http_status", "reason")
    rejects = [I.as_rejects(unusable, run_id, "pages", F.col("reason"), F.col("url"))]
    rejects += [I.as_rejects(without, run_id, name, EMPTY, F.col("url")) for name, without in empty.items()]
    rejects += [r for refused, _, _ in results for r in refused]
    I.write_rejects(reduce(DataFrame.unionByName, rejects), out)
    # Ledger last: pages count as loaded only once every table they feed has been written.
    tables.close(reduce(DataFrame.unionByName, [ledger for _, ledger, _ in results]))
    return spark.createDataFrame([counts for _, _, counts in results], REPORT)


def ingest_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_batch(spark, root)


def ingest_matches(
    spark: SparkSession,
    root: str,
    match_urls: DataFrame | None = None,
    out: str | None = None,
    base: str = config.DEFAULT_SITE,
) -> DataFrame:
    """Reload maps and scoreboards for the given match URLs, ignoring done sets.

    ``match_urls`` has a ``url`` column (default: every captured match page). Scoreboard pages of
    those matches are found through the scoreboard links on the match pages. Matches that are not
    stored yet get a stub row first, so their maps and scoreboards pass the parent check.
    """
    configure(spark)
    out = (out or new_run_folder(spark, "ingest_matches")).rstrip("/")
    pages = read_table(spark, root, "raw_pages")
    routed = route(pages)
    found = routed.where(F.col("kind") == "match")
    if match_urls is not None:  # site-relative and absolute URLs name the same page
        wanted = match_urls.select(U.site_path(F.col("url")).alias("path")).distinct()
        found = found.join(wanted, "path", "left_semi")
    ensure_checkpoint_dir(spark)
    rows = MP.match_page_rows(found.select(*pages.columns)).checkpoint()  # feeds maps and links, parsed once
    links = MP.choose_scoreboard_links(rows, base)
    link_ids = links.select(F.col("mapstats_id").cast("string").alias("item_key")).distinct()
    board_pages = routed.where(F.col("kind") == "scoreboard").join(link_ids, "item_key", "left_semi").select(*pages.columns)
    from arenaflow.plans.integrity import seed_parents

    maps = MP.choose_map_results(rows)
    boards = MP.extract_scoreboards(board_pages, links).checkpoint()
    stored_matches = read_table(spark, root, "matches")
    stubs = seed_parents(stored_matches, [maps, boards], base)
    matches = stored_matches.unionByName(stubs)
    matches.write.mode("overwrite").parquet(table_path(out, "matches"))
    results = {"matches": table_path(out, "matches")}
    loaded_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    for name, rows in (("map_results", maps), ("scoreboard_links", links), ("player_match_stats", boards)):
        merged = G.replace_rows(read_table(spark, root, name), conform(rows, name, loaded_at), list(schemas.NATURAL_KEYS[name]))
        merged.write.mode("overwrite").parquet(table_path(out, name))
        results[name] = table_path(out, name)
    return spark.createDataFrame(
        [(name, spark.read.parquet(path).count(), path) for name, path in results.items()],
        "table_name string, rows bigint, path string",
    )


def ingest_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_matches(spark, root)
