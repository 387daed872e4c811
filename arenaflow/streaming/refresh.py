"""Streaming merges of arriving rows or pages into stored tables.

A merge only needs a few arriving rows per key, its candidates: for a match the first finished row and the
last row in capture order, for an event its first completed card or else its latest. Candidates of two batches
combine into those of both, so a stream can keep them as its state, and the merged table follows from the stored
table and the state. The result is the same however the stream is cut into batches, and replaying a batch after a
failure rewrites the same versions.

Layout under the output folder (all versions keyed by the micro-batch id, so a replay overwrites):

* ``state/{batch}``   – per-key candidates after the batch;
* ``{table}/{batch}`` – the merged table after the batch;
* ``ledger/{batch}``  – one ledger row, written after the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.operators import merge as G
from arenaflow.operators.entity_pages import event_updates, first_completed_or_latest
from arenaflow.plans.ingest import REPORT, ingest_batch
from arenaflow.session import configure, new_run_folder
from arenaflow.sources.tables import read_table, table_path
from arenaflow.streaming.versions import RangedTables, committed_versions, file_system, version_path


@dataclass(frozen=True)
class Refresh:
    """How a stream refreshes one table.

    ``reduce`` turns a batch into candidates, ``combine`` joins earlier candidates with new ones, and ``apply``
    merges candidates into the stored rows.
    """

    table: str
    reduce: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


MATCHES = Refresh("matches", G.refresh_candidates, G.combine_candidates, G.apply_candidates)
EVENTS = Refresh(
    "tournaments",
    event_updates,
    lambda earlier, new: first_completed_or_latest(earlier.unionByName(new)),
    lambda stored, cards: G.refresh_rows(stored, cards, ["event_id"], closed="is_completed"),
)


def make_batch_writer(
    spark: SparkSession, stored: DataFrame, out: str, run_id: str, to_updates=None, policy: Refresh = MATCHES
):
    """The ``foreachBatch`` function: combine candidates, write state and merged table, then the ledger."""
    state_dir, table_dir, ledger_dir = f"{out}/state", f"{out}/{policy.table}", f"{out}/ledger"

    def write(batch: DataFrame, batch_id: int) -> None:
        candidates = policy.reduce(to_updates(batch) if to_updates is not None else batch)
        earlier = [v for v in committed_versions(spark, state_dir) if v < batch_id]
        if earlier:
            candidates = policy.combine(spark.read.parquet(version_path(state_dir, earlier[-1])), candidates)
        candidates.write.mode("overwrite").parquet(version_path(state_dir, batch_id))
        merged = policy.apply(stored, spark.read.parquet(version_path(state_dir, batch_id)))
        merged.write.mode("overwrite").parquet(version_path(table_dir, batch_id))
        rows = spark.read.parquet(version_path(table_dir, batch_id)).count()
        spark.createDataFrame(
            [(run_id, f"stream_{policy.table}", str(batch_id), None, "merged", rows)],
            schemas.schema("ledger"),
        ).write.mode("overwrite").parquet(version_path(ledger_dir, batch_id))

    return write


def latest_version(spark: SparkSession, out: str, stored: DataFrame, table: str = "matches") -> DataFrame:
    """The merged table after the last finished batch; the stored one before the first."""
    versions = committed_versions(spark, f"{out}/{table}")
    found = spark.read.parquet(version_path(f"{out}/{table}", versions[-1])) if versions else stored
    return found.select(*schemas.columns(table))


def read_arriving(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in a folder, or of one file and its later versions."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p, _ = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A table stored as one file: watch its folder, admitting only that file name.
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def run_refresh_stream(
    spark: SparkSession,
    stored: DataFrame,
    updates_path: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    run_id: str = "stream",
    source_schema: str | None = None,
    to_updates=None,
    policy: Refresh = MATCHES,
) -> DataFrame:
    """Consume every file under ``updates_path`` (available-now trigger) and return the final table.

    Progress lives in ``checkpoint`` (default ``{out}/_checkpoint``): stopping and restarting with the
    same folders resumes where the last committed micro-batch ended.
    """
    configure(spark)
    out = out.rstrip("/")
    stream = read_arriving(spark, updates_path, source_schema or schemas.TABLE_DDL["match_updates"], max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(make_batch_writer(spark, stored, out, run_id, to_updates, policy))
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, out, stored, policy.table)


def stream_match_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream ``match_updates`` into the stored ``matches`` with the refresh policy."""
    out = out or new_run_folder(spark, "stream_refresh")
    stored = read_table(spark, root, "matches")
    return run_refresh_stream(spark, stored, table_path(root, "match_updates"), out)


def refresh_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream event listings into the stored ``tournaments``: new events appear, open ones become completed."""
    out = out or new_run_folder(spark, "event_refresh")
    return run_refresh_stream(
        spark, read_table(spark, root, "tournaments"), table_path(root, "stats_pages"), out,
        source_schema=schemas.TABLE_DDL["stats_pages"], policy=EVENTS,
    )


def ingest_pages(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving captures of every page kind into the warehouse tables, one batch load per micro-batch.

    Each load starts from the tables of the one before and writes only the key ranges that its rows fall into, below
    ``out``; :func:`streamed_tables` reads them. Captures that wait for a parent row are offered again with the next
    batch. Stopping and restarting with the same ``out`` resumes after the last finished batch. However the pages are
    cut into batches, the tables hold the same keys; teams, players and news keep the details of the load that had them
    first. Returns the report of the last load.
    """
    configure(spark)
    out = out.rstrip("/")
    sources = [
        read_arriving(spark, table_path(root, name), schemas.TABLE_DDL["raw_pages"], max_files_per_trigger)
        for name in ("raw_pages", "stats_pages")
    ]
    tables = streamed_tables(spark, root, out)

    def load(batch: DataFrame, batch_id: int) -> None:
        tables.begin(batch_id)
        pages = batch
        if tables.last is not None:
            staged = spark.read.schema(batch.schema).parquet(f"{version_path(f'{out}/loads', tables.last)}/staged_pages")
            pages = batch.unionByName(staged.where(F.col("html").isNotNull()).select(batch.columns))
        report = ingest_batch(spark, root, out=version_path(f"{out}/loads", batch_id), pages=pages, tables=tables)
        report.write.mode("overwrite").parquet(version_path(f"{out}/report", batch_id))

    query = (
        sources[0].unionByName(sources[1]).writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = committed_versions(spark, f"{out}/report")
    if not versions:
        return spark.createDataFrame([], REPORT)
    return spark.read.parquet(version_path(f"{out}/report", versions[-1]))


def streamed_tables(spark: SparkSession, root: str, out: str) -> RangedTables:
    """The warehouse tables as the last finished load of :func:`ingest_pages` left them."""
    return RangedTables(spark, root, f"{out.rstrip('/')}/warehouse")


def ingest_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consume all captured pages as a stream and keep every warehouse table loaded; returns the last report."""
    return ingest_pages(spark, root, out or new_run_folder(spark, "ingest_stream"))
