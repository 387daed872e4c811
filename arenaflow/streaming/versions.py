"""Versions of stored tables, one for each micro-batch.

:class:`RangedTables` splits every table by ranges of its first key. A load reads and writes only the ranges that its
rows fall into, so what it writes follows the size of the load and not that of the table. Ids of new matches, players
and pages lie close together, so a load touches few ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.sources.tables import read_table

RANGE_IDS = 4096  # ids in one range
CURRENT = "table_name string, range string, load bigint"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a complete (``_SUCCESS``) version under ``folder``, ascending."""
    fs, p, jvm = file_system(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name))
    return sorted(out)


def version_path(folder: str, batch_id: int) -> str:
    return f"{folder}/{batch_id:012d}"


def key_range(table: str) -> Column:
    """The range of a row's first key: ids by thousands, dates by month."""
    key = schemas.NATURAL_KEYS[table][0]
    text = schemas.schema(table)[key].dataType.simpleString() == "string"
    found = F.substring(key, 1, 7) if text else F.floor(F.col(key) / RANGE_IDS).cast("string")
    return F.coalesce(found, F.lit("none"))


class RangedTables:
    """Warehouse tables in key ranges below ``folder``; ranges not written yet are read from the tables in ``stored``.

    * ``data/{table}/{load}/range=…`` – rows of the ranges that a load touched;
    * ``ledger/load=…``              – pages that a load dealt with;
    * ``current/{load}``             – which load holds the rows of each range; written last, so it completes the load.

    A load that broke off is invisible and is written again. Ranges that this run wrote and has replaced since are
    removed one load later, so that readers of the load before can finish. Those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, stored: str, folder: str, load: int | None = None):
        self.spark, self.stored, self.folder = spark, stored, folder
        self.made: set[str] = set()
        self.replaced: set[str] = set()  # by this load
        self.expired: set[str] = set()  # by the load before
        self.begin(load)

    def begin(self, load: int | None) -> None:
        """Start a load on the tables as the last finished one before it left them; without a number, only read."""
        done = [k for k in committed_versions(self.spark, f"{self.folder}/current") if load is None or k < load]
        self.load = load
        self.last = done[-1] if done else None
        self.current: dict[str, dict[str, int]] = {}
        self.touched: dict[str, list[str]] = {}
        if done:
            for row in self.spark.read.schema(CURRENT).parquet(version_path(f"{self.folder}/current", done[-1])).collect():
                self.current.setdefault(row["table_name"], {})[row["range"]] = row["load"]

    def _path(self, name: str, span: str, load: int) -> str:
        return f"{version_path(f'{self.folder}/data/{name}', load)}/range={span}"

    def read(self, name: str, ranges: list[str] | None = None) -> DataFrame:
        """A table, or only some of its ranges."""
        stored = read_table(self.spark, self.stored, name)
        if name == "ledger":
            if self.last is None:
                return stored
            loads = self.spark.read.schema(f"{schemas.TABLE_DDL[name]}, load bigint").parquet(f"{self.folder}/ledger")
            return stored.unionByName(loads.where(F.col("load") <= self.last).drop("load"))
        held = self.current.get(name, {})
        if held:
            known = self.spark.createDataFrame([(span,) for span in held], "range string")
            stored = stored.withColumn("range", key_range(name)).join(known, "range", "left_anti").drop("range")
        if ranges is not None:
            stored = stored.where(key_range(name).isin(ranges))
            held = {span: load for span, load in held.items() if span in ranges}
        paths = [self._path(name, span, load) for span, load in held.items()]
        if not paths:
            return stored
        return stored.unionByName(self.spark.read.schema(schemas.schema(name)).parquet(*paths))

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows in the ranges that ``rows`` fall into."""
        spans = rows.select(key_range(name).alias("range")).distinct()
        self.touched[name] = [row["range"] for row in spans.collect()]
        return self.read(name, self.touched[name])

    def save(self, name: str, merged: DataFrame) -> tuple[DataFrame, str]:
        """Write the touched ranges after the merge; returns the whole table and the place of what was written."""
        path = version_path(f"{self.folder}/data/{name}", self.load)
        if self.touched[name]:
            merged.withColumn("range", key_range(name)).repartition("range").write.mode("overwrite").partitionBy("range").parquet(path)
        held = self.current.setdefault(name, {})
        for span in self.touched[name]:
            if span in held:
                self.replaced.add(self._path(name, span, held[span]))
            held[span] = self.load
            self.made.add(self._path(name, span, self.load))
        return self.read(name), path

    def close(self, ledger: DataFrame) -> None:
        """Complete the load, then remove what the load before it had replaced."""
        ledger.write.mode("overwrite").parquet(f"{self.folder}/ledger/load={self.load}")
        rows = [(name, span, load) for name, spans in self.current.items() for span, load in spans.items()]
        current = self.spark.createDataFrame(rows, CURRENT).coalesce(1)
        current.write.mode("overwrite").parquet(version_path(f"{self.folder}/current", self.load))
        for path in self.expired & self.made:
            fs, p, _ = file_system(self.spark, path)
            fs.delete(p, True)
            self.made.discard(path)
        self.expired, self.replaced = self.replaced, set()
