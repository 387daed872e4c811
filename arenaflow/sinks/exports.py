"""Table dumps as CSV or JSON records, one folder per table named ``{table}_{yyyymmdd}``.

Each table is written by the executors as part files (never gathered on the driver), then read back
to report the row count actually written and the bytes on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow import config, schemas
from arenaflow.sources.tables import read_table

# CSV options that keep text exact: quotes doubled, blanks kept, empty text quoted, NULL empty.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is NULL and a quoted one is empty text. The reader maps any
# field equal to ``nullValue`` to NULL after unquoting, so it gets a character no text contains.
CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"} | {"nullValue": "\u0000", "multiLine": "true"}
# Texts may hold line feeds, so a CSV file can only be read as a whole, by one task; a long table gets many files.
CSV_FILE_ROWS = 200_000
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


def resolve_tables(name: str) -> list[str]:
    """``all`` or one known warehouse table name; anything else raises ``ValueError``."""
    if name == "all":
        return sorted(schemas.WAREHOUSE_TABLES)
    if name not in schemas.LOADED_TABLES:
        raise ValueError(f"unknown table: {name!r}")
    return [name]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (Hadoop file system, any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export(
    spark: SparkSession,
    root: str,
    table: str,
    out: str,
    fmt: str,
    as_of=None,
) -> DataFrame:
    """Dump one or all tables; returns ``table_name, rows, bytes, path`` sorted by name."""
    as_of = config.as_date(as_of)
    stamp = as_of.strftime("%Y%m%d")
    rows = []
    for name in resolve_tables(table):
        df = read_table(spark, root, name)
        path = f"{out.rstrip('/')}/{name}_{stamp}"
        if fmt == "csv":
            write_csv(df, path)
            back = read_csv(spark, path, df.schema)
        elif fmt == "json":
            write_json(df, path)
            back = read_json(spark, path, df.schema)
        else:
            raise ValueError(f"unknown format: {fmt!r}")
        rows.append((name, back.count(), folder_bytes(spark, path), path))
    return spark.createDataFrame(rows, "table_name string, rows bigint, bytes bigint, path string").orderBy("table_name")


def export_csv(spark: SparkSession, root: str, table: str = "all", out: str | None = None, as_of=None) -> DataFrame:
    from arenaflow.session import new_run_folder

    return export(spark, root, table, out or new_run_folder(spark, "export_csv"), "csv", as_of)


def export_json(spark: SparkSession, root: str, table: str = "all", out: str | None = None, as_of=None) -> DataFrame:
    from arenaflow.session import new_run_folder

    return export(spark, root, table, out or new_run_folder(spark, "export_json"), "json", as_of)


def export_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_csv(spark, root)


def export_json_job(spark: SparkSession, root: str) -> DataFrame:
    return export_json(spark, root)

