"""Consecutive row numbers in a global order, without a single-partition window.

A window over the whole table would move every row into one task. Instead the rows are range
partitioned and sorted, each partition numbers its own rows, and a tiny per-partition count table
(one row per partition) gives each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, … following ascending ``order`` (which should be unique per row)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("bigint") * F.lit(1 << 33)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted((r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid, count in counts:
        offsets[pid] = running
        running += count
    if not offsets:
        return ordered.drop("_pid", "_local").withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    return ordered.withColumn(name, (F.element_at(offset_map, F.col("_pid")) + F.col("_local") + 1).cast("bigint")).drop(
        "_pid", "_local"
    )
