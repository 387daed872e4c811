"""The snapshot bundle (Parquet, JSON records, CSV and a manifest) and its publication.

Parquet is written first, straight from the snapshot plan, while an :class:`Observation` collects the
quality counters in the same pass. JSON and CSV are then derived from the written Parquet, and the
manifest is written last, so a bundle with a manifest is always complete. A failed write raises; no
error text ever lands in a data file.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import matches as M
from arenaflow.functions.text import blank_to_null
from arenaflow.plans.snapshot import QUALITY_COUNTERS, SNAPSHOT_COLUMNS, snapshot
from arenaflow.session import new_run_folder
from arenaflow.sinks.exports import CSV_OPTIONS, CSV_READ_OPTIONS, JSON_OPTIONS
from arenaflow.sources.tables import read_table

FILES = {"json": "snapshot.json", "csv": "snapshot.csv", "parquet": "snapshot.parquet"}
MANIFEST = "manifest.json"
MANIFEST_SCHEMA = (
    "source string, game string, generated_at string, record_count bigint, schema_version string, "
    "columns array<string>, files map<string,string>, "
    "stats struct<status_mapped:bigint,status_heuristic:bigint,date_status_anomaly:bigint,"
    "dropped_no_teams:bigint,rows_out:bigint>"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _quality_metrics(as_of: dt.date) -> list:
    team_a, team_b = blank_to_null(F.col("team1_name")), blank_to_null(F.col("team2_name"))
    s1, s2 = F.col("team1_score"), F.col("team2_score")
    kept = team_a.isNotNull() | team_b.isNotNull()
    _, _, anomaly = M.resolve_match_date(F.col("date"), F.col("timestamp"), F.col("status"), s1, s2, as_of)
    mapped = M.status_mapped(F.col("status")) == 1
    return [
        F.count_if(kept & mapped).alias("status_mapped"),
        F.count_if(kept & ~mapped).alias("status_heuristic"),
        F.count_if(kept & (anomaly == 1)).alias("date_status_anomaly"),
        F.count_if(~kept).alias("dropped_no_teams"),
        F.count_if(kept).alias("rows_out"),
    ]


def _retract(spark: SparkSession, folder: str) -> None:
    """Mark the manifest as withdrawn before its data changes, so that a broken-off write never looks complete."""
    spark.createDataFrame([], "schema_version string").write.mode("overwrite").json(f"{folder}/{MANIFEST}")


def _switch(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers see the old text or the new one."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target, fresh = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fresh.getFileSystem(conf).create(fresh)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    over = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = over
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(fresh, target, options)


def write_bundle(
    spark: SparkSession,
    matches: DataFrame,
    out: str,
    source: str = config.DEFAULT_SOURCE,
    game: str = config.DEFAULT_GAME,
    as_of=None,
) -> DataFrame:
    """Write the bundle under ``out`` and return the manifest as a one-row DataFrame."""
    as_of = config.as_date(as_of)
    out = out.rstrip("/")
    observation = Observation("snapshot_quality")
    observed = matches.observe(observation, *_quality_metrics(as_of))
    parquet_path = f"{out}/{FILES['parquet']}"
    _retract(spark, out)
    snapshot(observed, source, as_of).write.mode("overwrite").parquet(parquet_path)
    stats = {k: int(observation.get.get(k, 0) or 0) for k in QUALITY_COUNTERS}

    written = spark.read.parquet(parquet_path).select(*SNAPSHOT_COLUMNS)
    written.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{out}/{FILES['json']}")
    written.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out}/{FILES['csv']}")

    record_count = written.count()
    if record_count != stats["rows_out"]:
        raise RuntimeError(f"snapshot wrote {record_count} rows but built {stats['rows_out']}")
    manifest = {
        "source": source,
        "game": game,
        "generated_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "record_count": record_count,
        "schema_version": config.SNAPSHOT_SCHEMA_VERSION,
        "columns": list(SNAPSHOT_COLUMNS),
        "files": dict(FILES),
        "stats": stats,
    }
    manifest_df = spark.createDataFrame(
        [(
            manifest["source"], manifest["game"], manifest["generated_at"], manifest["record_count"],
            manifest["schema_version"], manifest["columns"], manifest["files"], tuple(stats[k] for k in QUALITY_COUNTERS),
        )],
        MANIFEST_SCHEMA,
    )
    # Written last: its presence marks a complete bundle.
    manifest_df.coalesce(1).write.mode("overwrite").options(**JSON_OPTIONS).json(f"{out}/{MANIFEST}")
    return manifest_df


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder.rstrip('/')}/{MANIFEST}")


def snapshot_bundle_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str = config.DEFAULT_SOURCE,
    game: str = config.DEFAULT_GAME,
    as_of=None,
) -> DataFrame:
    """Build the bundle from the stored matches into ``out`` (a fresh shared folder by default)."""
    out = out or new_run_folder(spark, "snapshot")
    return write_bundle(spark, read_table(spark, root, "matches"), out, source, game, as_of)


def _read_format(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    from arenaflow.plans.snapshot import SNAPSHOT_COLUMNS as cols

    schema = "match_id string, match_date string, team_a string, team_b string, winner string, source_url string, status string, score_a bigint, score_b bigint, event_name string, format string, raw_status string"
    if fmt == "parquet":
        return spark.read.parquet(path).select(*cols)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def publish(spark: SparkSession, bundle: str, target: str) -> DataFrame:
    """Publish a written bundle under ``target``, then reconcile the counts of what readers find there.

    The data goes into a fresh folder. The manifest, one small file, is replaced last and lists the data's places, so
    readers who start from it see the old bundle or the new one, never a mix. A bundle that misses a part or whose
    manifest was withdrawn is refused before anything is written. Folders of earlier publications stay.

    Returns one row per data format with the rows read back from the published copy and the manifest's count.
    """
    bundle, target = bundle.rstrip("/"), target.rstrip("/")
    missing = [p for p in [*FILES.values(), MANIFEST] if not _exists(spark, f"{bundle}/{p}")]
    manifest = None if missing else read_manifest(spark, bundle).first()
    if manifest is None or manifest["record_count"] is None:
        raise FileNotFoundError(f"bundle is incomplete, missing: {missing or [MANIFEST]}")
    version = f"versions/{uuid.uuid4().hex}"
    for fmt, name in FILES.items():
        writer = _read_format(spark, fmt, f"{bundle}/{name}").write
        if fmt == "parquet":
            writer.parquet(f"{target}/{version}/{name}")
        elif fmt == "json":
            writer.options(**JSON_OPTIONS).json(f"{target}/{version}/{name}")
        else:
            writer.options(**CSV_OPTIONS).csv(f"{target}/{version}/{name}")
    places = {fmt: f"{version}/{name}" for fmt, name in FILES.items()}
    _switch(spark, f"{target}/{MANIFEST}", json.dumps(manifest.asDict(recursive=True) | {"files": places}, ensure_ascii=False))

    published = read_manifest(spark, target).first()
    expected = published["record_count"]
    rows = []
    for fmt, place in published["files"].items():
        n = _read_format(spark, fmt, f"{target}/{place}").count()
        rows.append((fmt, f"{target}/{place}", n, expected, n == expected))
    return spark.createDataFrame(rows, "format string, path string, rows bigint, expected bigint, ok boolean")


def publish_verify_job(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    source: str = config.DEFAULT_SOURCE,
    game: str = config.DEFAULT_GAME,
    as_of=None,
) -> DataFrame:
    """Build the bundle, publish it under ``target`` and reconcile each format with the manifest."""
    staging = new_run_folder(spark, "bundle")
    write_bundle(spark, read_table(spark, root, "matches"), staging, source, game, as_of)
    return publish(spark, staging, target or new_run_folder(spark, "published"))



