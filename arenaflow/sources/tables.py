"""Warehouse table access (scan, projection, SQL) over a folder of Parquet tables.

A warehouse folder holds one Parquet dataset per table, named ``{table}.parquet`` (a file or a
folder of part files). Every read uses the declared schema from :mod:`arenaflow.schemas`, so a
missing table comes back as an empty typed DataFrame rather than an inference error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arenaflow import schemas
from arenaflow.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a table not written yet is empty but typed.

    The schema is handed to the reader, so nothing is inferred; columns that a file lacks are NULL. The session
    settings the jobs rely on (UTC, adaptive execution) are applied first.
    """
    configure(spark)
    declared = schemas.schema(name)
    path = table_path(root, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).parquet(path)


def table_scan(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a named warehouse table, whole or projected in the given column order.

    Unknown table or column names raise ``ValueError``. Projection is applied before any other work,
    so Parquet reads only the chosen columns.
    """
    if name not in schemas.TABLE_DDL:
        raise ValueError(f"unknown table: {name!r}")
    df = read_table(spark, root, name)
    if columns is None:
        return df
    known = set(df.columns)
    missing = [c for c in columns if c not in known]
    if missing:
        raise ValueError(f"unknown column(s) for {name}: {missing}")
    return df.select(*columns)


def register_views(
    spark: SparkSession, root: str, names: Iterable[str] = schemas.LOADED_TABLES, prefix: str = "wh_"
) -> list[str]:
    """Register each table as a temporary view ``{prefix}{name}`` and return the view names."""
    views = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, root, name).createOrReplaceTempView(view)
        views.append(view)
    return views


def warehouse_sql(
    spark: SparkSession, root: str, sql: str, args: Sequence | dict | None = None, prefix: str = "wh_"
) -> DataFrame:
    """Run a caller's parameterised SQL over the warehouse tables registered as ``wh_<table>`` views.

    Parameters are bound by Spark (``?`` markers with a list, or ``:name`` markers with a dict), never
    spliced into the text.
    """
    register_views(spark, root, prefix=prefix)
    return spark.sql(sql, args=args) if args is not None else spark.sql(sql)
