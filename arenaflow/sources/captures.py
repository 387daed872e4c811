"""Captured pages from other places than the warehouse: JSON lines, and folders of loose HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config, schemas
from arenaflow.session import configure


def read_json_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captures stored as one JSON object a line; a line that is no such object gives a row of NULLs."""
    configure(spark)
    return spark.read.schema(schemas.schema("raw_pages")).json(path)


def read_html_captures(spark: SparkSession, folder: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    """One successful capture for each ``.html`` file below ``folder``, taken when the file was last changed.

    A file's place below the folder is the page's place on the site: ``matches/12/final.html`` holds ``/matches/12/final``.
    Characters that file names can't hold are percent-encoded (``results%3Foffset=100.html``). Bytes pass unchanged. Spark
    lists no empty files, so those give no row.
    """
    configure(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.html").load(folder)
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(folder)
    root = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    # "+" stands for itself in a path, while decoding would make it a space.
    name = F.replace(F.substr("path", F.lit(len(root.rstrip("/")) + 1)), F.lit("+"), F.lit("%2B"))
    site_path = F.try_url_decode(F.regexp_replace(name, r"\.html$", ""))
    return files.select(
        F.concat(F.lit(base.rstrip("/")), site_path).alias("url"),
        F.col("content").cast("string").alias("html"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
    )
