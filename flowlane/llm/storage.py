"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.session import job_folder

BROADCAST_ROWS = 300_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return the stored table.

    What was computed is then not computed again, survives lost executors, and has a
    size that Spark knows when it plans a join.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast if it has few rows.

    A larger one is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def write_exact_bytes(rows: DataFrame, path: str, separator: str, *partitions: str) -> None:
    """Write the binary column ``value`` as files that hold exactly its rows' bytes.

    Spark's text writer ends each row with ``separator``, so a row is given without its
    last byte, which must be that character. Files appear when their task has committed.
    """
    writer = rows.selectExpr("cast(value as string) value", *partitions).write.option(
        "lineSep", separator).option("maxRecordsPerFile", 0).option("compression", "none")
    (writer.partitionBy(*partitions) if partitions else writer).text(path)
