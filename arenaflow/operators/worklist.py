"""Work lists: what is done, what is still to load, and the pages to capture next.

All of these combine run-state files with warehouse tables through anti-joins and aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.operators.choose import pick
from arenaflow.operators.positions import number_rows
from arenaflow.sources import checkpoints as C

# Earliest periods of the site's archives: the first weekly ranking, and the first news month/year.
FIRST_RANKING_MONDAY = dt.date(2012, 9, 3)
FIRST_ARCHIVE_YEAR = 2012


def worklist_import(checkpoints: DataFrame) -> DataFrame:
    """Done sets as one row per stage and finished item."""
    return C.done_items(checkpoints)


def pending_work(checkpoints: DataFrame, target: DataFrame, target_key: str = "match_id", stage: str = "matches") -> DataFrame:
    """Listed match ids that are neither in the target table nor in the stage's done set."""
    candidates = C.id_list(checkpoints, C.MATCH_IDS_FILE, match_suffix=True).select(F.col("id").alias("match_id")).distinct()
    done = (
        C.done_items(checkpoints.where(F.col("path").endswith("/" + C.STATE_FILE) | (F.col("path") == C.STATE_FILE)))
        .where(F.col("stage") == stage)
        .select(F.col("item_key"))
    )
    present = target.select(F.col(target_key).alias("match_id")).where(F.col("match_id").isNotNull()).distinct()
    not_done = candidates.join(done, F.col("match_id").cast("string") == F.col("item_key"), "left_anti")
    return not_done.join(present, "match_id", "left_anti")


def match_url(base: str = config.DEFAULT_SITE) -> Column:
    """The stored URL of a row of ``matches``, else one built from its id."""
    template = F.concat(F.lit(base.rstrip("/") + "/matches/"), F.col("match_id").cast("string"), F.lit("/match"))
    return F.when(F.col("source_url") != "", F.col("source_url")).otherwise(template)


def lookup_urls(matches: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Each match's stored URL, else a URL built from its id (``templated`` = 1)."""
    templated = F.when(F.col("source_url") != "", 0).otherwise(1)
    return matches.select("match_id", match_url(base).alias("url"), templated.alias("templated"))


def ordered_worklist(checkpoints: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """The scoreboard work list: distinct link records numbered in id order, defaults filled in."""
    numbered = number_rows(worklist_records(checkpoints, base), ["mapstats_id"])
    return numbered.select("position", "mapstats_id", "match_id", "map_number", "map_name", "mapstats_url")


def worklist_records(checkpoints: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """One link record per scoreboard id from the run-state files, defaults filled in (no numbering)."""
    recs = C.scoreboard_link_records(checkpoints).where(F.col("mapstats_id").isNotNull())
    chosen = pick(recs, ["mapstats_id"], [F.col("bare"), F.col("path"), F.col("position")])
    url_missing = F.col("mapstats_url").isNull() | (F.col("mapstats_url") == "")
    filled = chosen.select(
        "mapstats_id",
        "match_id",
        F.coalesce(F.col("map_number"), F.lit(1).cast("bigint")).alias("map_number"),
        F.coalesce(F.col("map_name"), F.lit("unknown")).alias("map_name"),
        F.when(
            url_missing,
            F.concat(F.lit(base.rstrip("/") + "/stats/matches/mapstatsid/"), F.col("mapstats_id").cast("string"), F.lit("/match")),
        ).otherwise(F.col("mapstats_url")).alias("mapstats_url"),
    )
    return filled


def side_fanout(worklist: DataFrame) -> DataFrame:
    """Three page requests per scoreboard link: overall, counter-terrorist side and terrorist side."""
    sides = F.array(F.lit("overall"), F.lit("ct"), F.lit("t"))
    out = worklist.select("mapstats_id", "match_id", "map_number", "map_name", "mapstats_url", F.explode(sides).alias("side"))
    joiner = F.when(F.col("mapstats_url").contains("?"), F.lit("&side=")).otherwise(F.lit("?side="))
    url = F.when(F.col("side") == "overall", F.col("mapstats_url")).otherwise(
        F.concat(F.col("mapstats_url"), joiner, F.col("side"))
    )
    return out.select("mapstats_id", "match_id", "map_number", "map_name", "side", url.alias("url"))


def _team_ids_in_matches(matches: DataFrame) -> DataFrame:
    ids = matches.select(F.explode(F.array("team1_id", "team2_id")).alias("team_id"))
    return ids.where(F.col("team_id").isNotNull()).distinct()


def entity_universe(checkpoints: DataFrame, matches: DataFrame) -> DataFrame:
    """Team ids to visit: listed ids (listed slug) plus ids seen in matches (default slug)."""
    listed = C.slug_map(checkpoints, C.TEAM_IDS_FILE)
    listed = pick(listed.select(F.col("id").alias("team_id"), "slug", "path"), ["team_id"], [F.col("path")])
    seen = _team_ids_in_matches(matches)
    both = listed.select("team_id", "slug", F.lit(1).alias("listed")).unionByName(
        seen.select("team_id", F.lit(None).cast("string").alias("slug"), F.lit(0).alias("listed"))
    )
    agg = both.groupBy("team_id").agg(F.max("listed").alias("listed"), F.max("slug").alias("slug"))
    return agg.select(
        "team_id",
        F.coalesce(F.col("slug"), F.concat(F.lit("team-"), F.col("team_id").cast("string"))).alias("slug"),
        F.col("listed").cast("int").alias("listed"),
    )


def first_nonempty_source(checkpoints: DataFrame, teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Team ids from the first source that has any: the stored list, the teams table, then matches."""
    listed = C.slug_map(checkpoints, C.TEAM_IDS_FILE).select(F.col("id").alias("team_id"), F.lit(1).alias("source"))
    stored = teams.select("team_id", F.lit(2).alias("source")).where(F.col("team_id").isNotNull())
    seen = _team_ids_in_matches(matches).select("team_id", F.lit(3).alias("source"))
    # A source is asked for one row, and the next only if there is none, so later sources are not read.
    chosen = next((source for source in (listed, stored, seen) if not source.isEmpty()), listed)
    return chosen.distinct().select("team_id", F.col("source").cast("int").alias("source"))


def run_summary(checkpoints: DataFrame) -> DataFrame:
    """Finished items per stage, listed items for stages with an id list, percent done, and a total."""
    done = C.done_items(checkpoints).groupBy("stage").agg(F.count(F.lit(1)).alias("done"))
    stages = C.stages_present(checkpoints)
    totals = (
        C.id_list(checkpoints, C.MATCH_IDS_FILE).select(F.lit("matches").alias("stage"), "id")
        .unionByName(C.slug_map(checkpoints, C.PLAYER_IDS_FILE).select(F.lit("players").alias("stage"), "id"))
        .unionByName(C.slug_map(checkpoints, C.TEAM_IDS_FILE).select(F.lit("teams").alias("stage"), "id"))
        .unionByName(C.id_list(checkpoints, C.EVENT_IDS_FILE).select(F.lit("events").alias("stage"), "id"))
        .groupBy("stage")
        .agg(F.countDistinct("id").alias("total"))
    )
    per_stage = stages.join(done, "stage", "left").join(totals, "stage", "left").select(
        "stage", F.coalesce(F.col("done"), F.lit(0)).cast("bigint").alias("done"), F.col("total").cast("bigint").alias("total")
    )
    # Percent to one decimal, half-up, in exact integer arithmetic.
    tenths = F.floor((F.col("done") * 2000 + F.col("total")) / (F.col("total") * 2))
    percent = F.when(F.col("total") > 0, (tenths / 10.0).cast("double"))
    rows = per_stage.select("stage", "done", "total", percent.alias("percent"))
    overall = per_stage.agg(
        F.lit(None).cast("string").alias("stage"),
        F.coalesce(F.sum("done"), F.lit(0)).cast("bigint").alias("done"),
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("double").alias("percent"),
    )
    return rows.unionByName(overall)


_MONTH_NAME = "MMMM"


def calendar_backfill(checkpoints: DataFrame, as_of=None, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Ranking weeks, news months and ranking years up to ``as_of`` that are not done, with URLs.

    The month and year containing ``as_of`` are still open, so they are always listed.
    """
    as_of = config.as_date(as_of)
    spark = checkpoints.sparkSession
    base = base.rstrip("/")
    cal = spark.range(1).select(F.lit(as_of).alias("as_of"))
    mondays = cal.select(
        F.explode(
            F.when(
                F.lit(FIRST_RANKING_MONDAY) <= F.col("as_of"),
                F.sequence(F.lit(FIRST_RANKING_MONDAY), F.col("as_of"), F.expr("interval 7 days")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("d")
    )
    months = cal.select(
        F.explode(
            F.sequence(F.lit(dt.date(FIRST_ARCHIVE_YEAR, 1, 1)), F.trunc(F.col("as_of"), "month"), F.expr("interval 1 month"))
        ).alias("d")
    )
    years = cal.select(F.explode(F.sequence(F.lit(FIRST_ARCHIVE_YEAR), F.year("as_of"))).alias("y"))
    month_word = F.lower(F.date_format(F.col("d"), _MONTH_NAME))
    periods = (
        mondays.select(
            F.lit("rankings").alias("stage"),
            F.date_format("d", "yyyy-MM-dd").alias("period"),
            F.concat_ws("/", F.lit(base + "/ranking/teams"), F.year("d").cast("string"), month_word, F.dayofmonth("d").cast("string")).alias("url"),
            F.lit(False).alias("open"),
        )
        .unionByName(
            months.select(
                F.lit("news").alias("stage"),
                F.date_format("d", "yyyy-MM").alias("period"),
                F.concat_ws("/", F.lit(base + "/news/archive"), F.year("d").cast("string"), month_word).alias("url"),
                (F.date_format("d", "yyyy-MM") == F.lit(as_of.strftime("%Y-%m"))).alias("open"),
            )
        )
        .unionByName(
            years.select(
                F.lit("player_rankings").alias("stage"),
                F.col("y").cast("string").alias("period"),
                F.concat(F.lit(base + "/news/top-20-players-of-"), F.col("y").cast("string")).alias("url"),
                (F.col("y") == F.lit(as_of.year)).alias("open"),
            )
        )
    )
    done = C.done_items(checkpoints).select("stage", F.col("item_key").alias("period"))
    closed = periods.where(~F.col("open"))
    pending = closed.join(done, ["stage", "period"], "left_anti").unionByName(periods.where(F.col("open")))
    return pending.select("stage", "period", "url")


RESULTS_PAGE_STEP = 100
FAILED_RUN = 5


def listing_cutoff(results_state: DataFrame) -> DataFrame:
    """Where the captured results listing ends.

    ``results_state`` has one row per captured offset: ``offset`` and ``state`` (``rows``, ``empty``
    or ``failed``). Offsets up to the largest one that have no row count as failed. The cutoff is the
    first empty offset, or the offset that completes five failed ones in a row.

    Runs of failures are found with an aggregate, not a window: each failed offset votes for itself
    and the next four offsets, and an offset with five votes ends a run. The offset grid is a
    distributed range; only two numbers (the largest offset and the cutoff) come back to the driver,
    so no step gathers the listing into one task and the plans stay flat.
    """
    step = RESULTS_PAGE_STEP
    spark = results_state.sparkSession
    known = results_state.groupBy("offset").agg(
        F.max(F.when(F.col("state") == "rows", 2).when(F.col("state") == "empty", 1).otherwise(0)).alias("s")
    )
    top = known.agg(F.max("offset")).first()[0]
    grid = spark.range(0, (top + 1) if top is not None and top >= 0 else 0, step).select(F.col("id").alias("offset"))
    full = grid.join(known, "offset", "left").select(
        "offset",
        F.when(F.col("s") == 2, "rows").when(F.col("s") == 1, "empty").otherwise("failed").alias("state"),
    )
    failed = full.where(F.col("state") == "failed")
    votes = failed.select(F.explode(F.sequence(F.col("offset"), F.col("offset") + (FAILED_RUN - 1) * step, F.lit(step).cast("bigint"))).alias("offset"))
    run_ends = votes.groupBy("offset").count().where(F.col("count") >= FAILED_RUN).select("offset")
    stops = full.where(F.col("state") == "empty").select("offset").unionByName(run_ends)
    cutoff = stops.agg(F.min("offset")).first()[0]
    counted = full.where(F.col("state") == "rows")
    if cutoff is not None:
        counted = counted.where(F.col("offset") < F.lit(cutoff))
    return counted.agg(
        F.lit(cutoff).cast("bigint").alias("cutoff_offset"),
        F.count(F.lit(1)).cast("bigint").alias("pages_with_rows"),
        F.max("offset").cast("bigint").alias("last_offset"),
    )
