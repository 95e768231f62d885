"""Stored Parquet tables, read as tables or replayed as streams."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlane.functions.time import floor_time


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table (a single file or a folder of files)."""
    return spark.read.parquet(path)


def _is_single_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


# Session setting that bounds how many files each micro-batch of a table stream takes.
FILES_PER_TRIGGER_CONF = "flowlane.stream.maxFilesPerTrigger"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | str | None = None) -> DataFrame:
    """Read a stored Parquet table as a stream.

    A folder is watched for new files; a single file is read through its folder with
    a file-name filter, since a stream source needs a folder. The schema comes from
    ``schema`` or else from the table's own footers (no inference pass over the data). Each micro-batch takes at
    most ``max_files_per_trigger`` files (default: the session setting
    ``flowlane.stream.maxFilesPerTrigger``, else no limit), which keeps catch-up runs
    over large tables in bounded batches.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        configured = spark.conf.get(FILES_PER_TRIGGER_CONF, None)
        max_files_per_trigger = int(configured) if configured else None
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stage_by_time(df: DataFrame, folder: str, time_col: str, seconds: int,
                  bucket_col: str = "bucket", max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as Parquet files partitioned by epoch-aligned buckets of ``time_col``.

    Each bucket is a folder of its own, so a stream reading the folder with a files-per-
    trigger limit takes a bounded slice per batch. Rows are first gathered by ranges of
    time, so a bucket gets few files however many tasks read the table, and a hot bucket is
    still written by several tasks. Files are capped in rows.
    """
    (df.repartitionByRange(time_col).withColumn(bucket_col, F.date_format(floor_time(time_col, seconds), "yyyyMMddHHmmss"))
       .write.mode("errorifexists")
       .option("maxRecordsPerFile", str(max_records_per_file))
       .partitionBy(bucket_col)
       .parquet(folder))
