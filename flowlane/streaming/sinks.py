"""Sinks: where streaming results go.

All sinks are replay safe: Spark re-runs a batch that was not committed before a
failure, and each sink makes that re-run replace, not repeat, the batch's output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from io import BufferedReader
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlane.functions.time import floor_time
from flowlane.streaming.runner import run_stream

VERSION_COL = "batch_version"
# Local property in which Spark keeps the id of the streaming query that runs a batch.
QUERY_ID = "sql.streaming.queryId"
# Table of the files that hold the lines of each batch; readers of the folder skip this name.
FILES_TABLE = "_files"
LINES_AT_ONCE = 10_000
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def append_to_table(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (), trigger: dict | None = None,
                    ) -> StreamingQuery:
    """Append each batch's new rows to a file table (exactly once: the file sink's
    log lists only committed files, and readers of ``path`` see only those)."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_stream(writer, checkpoint, trigger)


def write_each_batch(stream: DataFrame, checkpoint: str,
                     handler: Callable[[DataFrame, int], None], output_mode: str = "append",
                     trigger: dict | None = None,
                     settings: dict[str, str] | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Hand each batch, with its id, to ``handler`` (which must be replay safe)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return run_stream(writer, checkpoint, trigger, state_partitions=state_partitions, settings=settings)


class VersionedResult:
    """A result that is replaced as a whole and stays readable meanwhile.

    Every result goes to a folder of its own. Only when it is complete is that folder's name
    appended to a small table, and readers take the newest name. So a failed or running write
    changes nothing for them, and a replayed batch adds an equal result. Older folders are
    kept; they can be removed once nobody reads them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, df: DataFrame, number: int) -> None:
        """Make ``df`` the result, if no result has a greater ``number``."""
        folder = f"{self.path}/results/{int(number)}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        name = self.spark.range(1).select(F.lit(int(number)).alias("number"), F.lit(folder).alias("folder"),
                                          F.current_timestamp().alias("written"))
        name.coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def read(self) -> DataFrame:
        """The newest complete result."""
        newest = (self.spark.read.schema("number INT, folder STRING, written TIMESTAMP")
                  .parquet(f"{self.path}/published").agg(F.max_by("folder", F.struct("number", "written"))))
        return self.spark.read.parquet(newest.first()[0])

    def exists(self) -> bool:
        """Whether any result was published."""
        try:
            self.read()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True


def replace_table_each_batch(stream: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None,
                             order_by: Sequence[Column] = (),
                             state_partitions: int | None = None) -> StreamingQuery:
    """Complete mode: after each batch the newest version of the result at ``path`` holds
    the whole result (see ``VersionedResult``).

    ``order_by`` sorts each delivered result (a complete-mode stream may be sorted).
    ``state_partitions`` is explained at ``run_stream``.
    """
    if order_by:
        stream = stream.orderBy(*order_by)

    def replace(batch: DataFrame, batch_id: int) -> None:
        VersionedResult(batch.sparkSession, path).publish(batch, batch_id)

    return write_each_batch(stream, checkpoint, replace, "complete", trigger, state_partitions=state_partitions)


def merge_result_each_batch(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str],
                            trigger: dict | None = None) -> StreamingQuery:
    """Update mode: each batch inserts the rows with new ``keys`` into the result at ``path``
    and replaces the others.

    The merged rows become the result's next version, so readers find one row per key and
    never a half-merged table. A replayed batch merges the same rows again.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        result = VersionedResult(batch.sparkSession, path)
        rows = batch.withColumn("_new", F.lit(True))
        if result.exists():
            rows = rows.unionByName(result.read().withColumn("_new", F.lit(False)))
        values = [c for c in batch.columns if c not in keys]
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        result.publish(merged.select(*[F.col(c if c in keys else f"_row.{c}") for c in batch.columns]), batch_id)

    # The extra batch after the data only advances the watermark; it would change no row.
    return write_each_batch(stream, checkpoint, merge, "update", trigger, settings={NO_DATA_BATCHES: "false"})


def recompute_changed_keys(stream: DataFrame, kept: str, result: str, checkpoint: str, key: str,
                           compute: Callable[[DataFrame], DataFrame],
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the stream's rows at ``kept`` and publish ``compute`` of them at ``result``.

    ``compute`` must treat each ``key`` (never NULL) on its own and return it. A batch computes
    the keys that it brings rows for again, from all their rows so far, and takes over the
    results of the others. So a late row counts as if it had been on time, and a replayed
    batch changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        published = VersionedResult(spark, result)
        batch.write.mode("overwrite").parquet(f"{kept}/micro_batch={int(batch_id)}")
        stored = spark.read.parquet(kept).where(F.col("micro_batch") <= batch_id)
        rows = stored.drop("micro_batch")
        if published.exists():
            changed = stored.where(F.col("micro_batch") == batch_id).select(key).distinct()
            others = published.read().join(changed, key, "left_anti")
            found = compute(rows.join(changed, key, "left_semi")).unionByName(others)
        else:
            found = compute(rows)
        published.publish(found, batch_id)

    return write_each_batch(stream, checkpoint, update, trigger=trigger)


class KeyedTable:
    """A result table keyed by columns and updated by merging changed rows.

    Each write stores the rows it touches as one version (a ``batch_version=N``
    folder); re-writing a version replaces it, so a replayed batch leaves the table
    unchanged. Reading returns, per key, the row of the newest version, or the row
    ranked highest by ``order`` when writes carry their own write time. Writes cost
    only the changed rows; the merge happens in one aggregation when reading.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[Column] | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order) if order else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{VERSION_COL}={int(version)}")

    def merge_updates(self, stream: DataFrame, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
        """Update mode: merge the rows each batch changed, by key.

        A run that catches up skips the extra batch Spark runs after the data only to
        advance the watermark: in update mode that batch drops expired state and
        emits nothing.
        """
        def merge(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, batch_id)
        return write_each_batch(stream, checkpoint, merge, "update", trigger,
                                settings={NO_DATA_BATCHES: "false"})

    def compact_into(self, path: str) -> "KeyedTable":
        """Write the current content (one row per key) as version 0 of a new table at
        ``path`` and return it, so reads stop merging the accumulated versions."""
        compacted = KeyedTable(self.spark, path, self.keys, self.order)
        compacted.write(self.read(), 0)
        return compacted

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        values = [c for c in df.columns if c not in self.keys and c != VERSION_COL]
        rank = F.struct(*(self.order or [F.col(VERSION_COL)]))
        newest = (df.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), rank).alias("_newest")))
        return newest.select(*self.keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


class ParsedTable:
    """Parsed lines, with those that do not parse set aside.

    One pass writes both: valid rows go to ``is_valid=true`` under the batch's folder,
    the others to ``is_valid=false`` with their raw text. A replayed batch replaces its
    folder.
    """

    def __init__(self, parsed: DataFrame, path: str, columns: Sequence[str], raw: str = "value"):
        self.spark = parsed.sparkSession
        self.path = path
        self.columns, self.raw = list(columns), raw
        self.schema = self._rows(parsed).schema

    def _rows(self, parsed: DataFrame) -> DataFrame:
        text = F.when(~F.col("is_valid"), F.col(self.raw)).alias(self.raw)
        return parsed.select(*self.columns, text, "is_valid")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (self._rows(batch).write.mode("overwrite").partitionBy("is_valid")
         .parquet(f"{self.path}/batch_id={int(batch_id)}"))

    def read(self) -> DataFrame:
        """The valid rows."""
        return self._stored().where("is_valid").select(*self.columns)

    def read_invalid(self) -> DataFrame:
        """The lines set aside, with what identifies them."""
        return self._stored().where("NOT is_valid").select(*self.columns, self.raw)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def write_batches_by_time(stream: DataFrame, folder: str, checkpoint: str, time_col: str,
                          seconds: int, fmt: str, trigger: dict | None = None,
                          ) -> StreamingQuery:
    """Save each arrival-time batch (``seconds`` long, epoch aligned) as its own output.

    Output folders are ``micro_batch=<id>/batch_second=<epoch seconds>``. A re-run
    micro-batch overwrites its own folder, so retries replace output instead of
    adding to it. ``fmt`` is any
    file format; for ``text`` the stream must carry one string column besides
    ``time_col``. Outputs in ``text`` and ``json`` are one file each, which
    ``read_lines_by_time`` reads back without listing the folders.
    """
    def save_lines(batch: DataFrame, batch_id: int) -> None:
        values = [c for c in batch.columns if c != time_col]
        line = F.to_json(F.struct(*values)) if fmt == "json" else F.col(values[0])
        lines = batch.select(F.unix_seconds(floor_time(time_col, seconds)).alias("batch_second"),
                             F.coalesce(line, F.lit("")).alias("value"))
        write = _line_file_writer(f"{folder}/micro_batch={int(batch_id)}", f"lines.{fmt}")
        # A fixed number of partitions, so that all of a second's rows stay in one task.
        (lines.repartition(batch.sparkSession.sparkContext.defaultParallelism, "batch_second")
              .sortWithinPartitions("batch_second")
              .mapInArrow(write, "batch_second BIGINT, file STRING")
              .write.mode("overwrite").parquet(f"{folder}/{FILES_TABLE}/micro_batch={int(batch_id)}"))

    def save(batch: DataFrame, batch_id: int) -> None:
        # Rebalancing gathers each second's rows in about one file, whatever splits they
        # were read from; adaptive execution cuts up a second that is too large for a task.
        (batch.withColumn("batch_second", F.unix_seconds(floor_time(time_col, seconds)))
              .drop(time_col)
              .hint("rebalance", "batch_second")
              .write.mode("overwrite")
              .partitionBy("batch_second")
              .format(fmt).save(f"{folder}/micro_batch={int(batch_id)}"))

    return write_each_batch(stream, checkpoint, save_lines if fmt in ("text", "json") else save,
                            "append", trigger)


def _line_file_writer(target: str, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows of ``batch_second`` and ``value``, sorted, to one file per second; returns the files.

    A file gets its name when it is complete, so a repeated task replaces it as a whole.
    """
    def write_file(store, folder: str, lines: Iterator[tuple[int, str]]) -> None:
        store.create_dir(folder)
        unfinished = f"{folder}/_{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            for _, line in lines:
                out.write(f"{line}\n".encode())
        store.move(unfinished, f"{folder}/{name}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(target)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def written() -> Iterator[tuple[int, str]]:
            for second, lines in groupby(rows, lambda row: row[0]):
                folder = f"batch_second={'__HIVE_DEFAULT_PARTITION__' if second is None else second}"
                write_file(store, f"{base}/{folder}", lines)
                yield second, f"{target.rsplit('/', 1)[1]}/{folder}/{name}"

        for part in batched(written(), LINES_AT_ONCE):
            seconds, files = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(seconds, pa.int64()), pa.array(files)],
                                             ["batch_second", "file"])

    return write


def read_lines_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_second`` and ``value`` of every line that ``write_batches_by_time`` wrote."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)

        def lines() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for second, file in zip(*(c.to_pylist() for c in batch.columns)):
                    with BufferedReader(store.open_input_file(f"{base}/{file}")) as stream:
                        for line in stream:
                            yield second, line.removesuffix(b"\n")

        for part in batched(lines(), LINES_AT_ONCE):
            seconds, values = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(seconds, pa.int64()), pa.array(values, pa.binary()).cast(
                pa.string())], ["batch_second", "value"])

    files = spark.read.schema("batch_second BIGINT, file STRING").parquet(f"{folder}/{FILES_TABLE}")
    return files.select("batch_second", "file").mapInArrow(read, "batch_second BIGINT, value STRING")


def publish_messages(stream: DataFrame, checkpoint: str, topic: str,
                     bootstrap_servers: str | None = None, capture_path: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` rows to a topic.

    With ``bootstrap_servers`` rows go to Kafka. Otherwise they are captured in a
    Parquet table at ``capture_path`` with the ``topic`` each message was sent to,
    which lets the same job run where no broker is reachable.
    """
    rows = stream.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
    if bootstrap_servers:
        writer = (rows.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
        return run_stream(writer, checkpoint, trigger)
    if not capture_path:
        raise ValueError("give bootstrap_servers or capture_path")
    return append_to_table(rows.select(F.lit(topic).alias("topic"), "key", "value"),
                           capture_path, checkpoint, trigger=trigger)


class BatchAppendTable:
    """Appends each batch to a table together with its ``batch_id``.

    A replayed batch replaces what its first run wrote. With a JDBC ``url`` the table
    lives in a database, where it also has the ``run_id`` of the streaming query: a query
    started anew counts its batches from 0 again, and its rows are added. Executors write
    a batch to a staging table; one transaction then moves it to the table, so a failure
    leaves the whole batch or nothing. ``connect`` opens that transaction's connection
    (Python's DB-API) and is called on Spark's driver. Only one run of a query may write
    at a time. Without a ``url`` the table is a folder of Parquet files with one sub-folder
    per batch.
    """

    def __init__(self, spark: SparkSession, table: str, url: str | None = None,
                 properties: dict[str, str] | None = None,
                 connect: Callable[[], Any] | None = None):
        if url and not connect:
            raise ValueError("a database table needs connect, which opens a connection to it")
        self.spark = spark
        self.table = table
        self.url = url
        self.properties = dict(properties or {})
        self.connect = connect

    def _append_to_database(self, batch: DataFrame, batch_id: int, run_id: str) -> None:
        staging = f"{self.table}_staging_{run_id.replace('-', '')}"
        tagged = batch.select("*", F.lit(run_id).alias("run_id"),
                              F.lit(batch_id).cast("bigint").alias("batch_id"))
        tagged.write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.table} AS "
                           f"SELECT * FROM {staging} WHERE 1 = 0")
            cursor.execute(f"DELETE FROM {self.table} "
                           f"WHERE run_id = '{run_id}' AND batch_id = {int(batch_id)}")
            cursor.execute(f"INSERT INTO {self.table} SELECT * FROM {staging}")
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def append(self, batch: DataFrame, batch_id: int, run_id: str | None = None) -> None:
        """Write one batch. ``run_id`` (a UUID) is by default the id of the streaming query
        that delivers the batch, which its checkpoint keeps over restarts."""
        if self.url:
            run_id = run_id or batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
            self._append_to_database(batch, batch_id, str(uuid.UUID(run_id)))
        else:
            batch.write.mode("overwrite").parquet(f"{self.table}/batch_id={int(batch_id)}")

    def run(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None,
            ) -> StreamingQuery:
        return write_each_batch(stream, checkpoint, self.append, "append", trigger)

    def read(self) -> DataFrame:
        if self.url:
            return self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        return self.spark.read.parquet(self.table)


def ship_by_value(*modules) -> None:
    """Pickle these modules' functions and classes by value, so Python workers run
    them without the package installed (for writers used in ``foreach``)."""
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


class RowWriter:
    """A per-row writer for ``writeStream.foreach``.

    On each executor, ``open`` makes a connection with ``connect(partition_id,
    epoch_id)``, ``process`` runs ``statement`` once per row with the row's
    ``columns`` bound as parameters (never spliced into the text), and ``close``
    closes the connection. Connections must make a re-run epoch idempotent.
    """

    def __init__(self, connect: Callable[[int, int], Any], statement: str,
                 columns: Sequence[str]):
        self.connect = connect
        self.statement = statement
        self.columns = list(columns)
        self.connection = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.connection = self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.connection.execute(self.statement, tuple(row[c] for c in self.columns))

    def close(self, error) -> None:
        if self.connection is not None:
            self.connection.close()
            self.connection = None


class ParameterLogConnection:
    """A connection that records each statement's bound parameters as JSON lines.

    One file per (epoch, partition) on any file system pyarrow reaches (local,
    HDFS, S3, GCS); a re-run epoch overwrites its own file. It stands in for a key-
    value store where none is reachable: the log can be read back as a table and
    resolved per key like the store would.
    """

    def __init__(self, folder: str, columns: Sequence[str], partition_id: int, epoch_id: int):
        from pyarrow import fs

        self.columns = list(columns)
        filesystem, base = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(f"{base}/epoch={epoch_id}", recursive=True)
        self.stream = filesystem.open_output_stream(
            f"{base}/epoch={epoch_id}/partition-{partition_id:05d}.json")

    def execute(self, statement: str, params: tuple) -> None:
        record = dict(zip(self.columns, params))
        for key, value in record.items():
            if hasattr(value, "isoformat"):
                record[key] = value.isoformat()
        line = json.dumps(record, ensure_ascii=False) + "\n"
        self.stream.write(line.encode("utf-8"))

    def close(self) -> None:
        self.stream.close()
