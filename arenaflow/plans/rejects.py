"""What loading drops: pages that can't be used, records that fail a condition, and pages without any record.

A site that changes its layout shows up here first, as pages whose tables suddenly hold no row that passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import urls as U
from arenaflow.operators import entity_pages as E
from arenaflow.operators import integrity as I
from arenaflow.operators import match_pages as MP
from arenaflow.operators.choose import desc_time, pick
from arenaflow.operators.extract import unless
from arenaflow.operators.pages import extract_captures, read_all_pages, route
from arenaflow.plans.ingest import stage_pages
from arenaflow.session import ensure_checkpoint_dir, new_run_folder, new_run_id


def _with_match_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", unless(F.col("match_id") > 0, "missing_id"))


def _players_on(pages: DataFrame) -> DataFrame:
    raw = extract_captures(pages, ["scoreboard"], MP.SIDE_SCOREBOARD)
    player = U.id_by_regex(F.col("player_href"), r"/stats/players/([0-9]+)")
    return raw.withColumn(
        "reason", F.coalesce(unless(F.size("cells") >= 5, "too_few_cells"), unless(player > 0, "missing_id"))
    )


# All records of each page kind that must hold some, with the reason for dropping them.
RECORDS = {
    "results": lambda pages: _with_match_id(MP.results_rows(pages, latest=False)),
    "schedule": lambda pages: _with_match_id(MP.schedule_rows(pages, latest=False)),
    "listing": E.listing_rows,
    "news_archive": E.news_rows,
    "team": lambda pages: E.membership_rows(extract_captures(pages, ["team"], E.MEMBERSHIPS)),
    "scoreboard": _players_on,
    "event": E.placement_rows,
    "ranking": E.ranking_rows,
    "player_events": E.player_event_rows,
    "player_maps": E.player_map_rows,
    "team_maps": E.team_map_rows,
}
CAPTURE = ["url", "fetched_at", "kind"]


def counting_captures(pages: DataFrame) -> DataFrame:
    """One capture per page, by URL and time: the latest usable one, else the latest. ``usable`` tells which."""
    narrow = route(pages).select("path", "url", "fetched_at", "http_status", "kind", "usable")
    return pick(narrow, ["path"], [-F.col("usable"), desc_time(F.col("fetched_at")), F.col("url")])


def rejected(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Every dropped page (ordinal 0) and record (numbered from 1 on its page), also written to ``rejects`` below ``out``.

    Only the capture that counts is looked at: a page's latest usable one. Repeated rows of a capture count once.
    """
    ensure_checkpoint_dir(spark)
    chosen = counting_captures(pages).checkpoint()
    usable = chosen.where(F.col("usable") == 1)
    staged = stage_pages(pages.join(usable, ["url", "fetched_at"], "left_semi").select(pages.columns), f"{out}/staged_pages")

    def records(kind: str) -> DataFrame:
        mine = RECORDS[kind](staged.where(F.col("kind") == kind).select(pages.columns))
        details = F.to_json(F.struct(*[c for c in mine.columns if c != "reason"]), {"ignoreNullFields": "false"})
        return mine.select(
            "url", "fetched_at", F.lit(kind).alias("kind"), (F.col("ordinal") + 1).alias("ordinal"), "reason",
            F.when(F.col("reason").isNotNull(), details).alias("record_json"),
        )

    read = reduce(DataFrame.unionByName, map(records, RECORDS)).checkpoint()  # each page is parsed once
    passing = read.where(F.col("reason").isNull()).select("url", "fetched_at")
    must = usable.where(F.col("kind").isin(*RECORDS))
    empty = must.join(passing, ["url", "fetched_at"], "left_anti").withColumn("reason", F.lit("no_rows"))
    unusable = chosen.where(F.col("usable") == 0).withColumn("reason", F.lit("unusable"))
    whole = empty.unionByName(unusable).select(
        *CAPTURE, F.lit(0).cast("bigint").alias("ordinal"), "reason",
        F.to_json(F.struct("url", "fetched_at", "http_status", "kind")).alias("record_json"),
    )
    dropped = read.where(F.col("reason").isNotNull()).dropDuplicates(["url", "fetched_at", "ordinal"]).unionByName(whole)
    I.write_rejects(dropped.select(F.lit(new_run_id()).alias("run_id"), F.col("kind").alias("stage"), "url", "reason", "record_json"), out)
    return dropped.drop("record_json")


def ingest_rejects_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dropped pages and records of all captured pages in a folder, with the reason for each."""
    return rejected(spark, read_all_pages(spark, root), out or new_run_folder(spark, "rejects"))
