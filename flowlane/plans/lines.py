"""Text-line stream jobs: filters, numbers, words and per-batch results.

Lines arrive with their arrival time ``received``. A "batch" of a socket-style
stream is the lines of one whole UTC second of arrival (``batch_time``). Per-batch
results are computed as epoch-aligned arrival windows: every micro-batch stores partial
results, which are combined per window and key when they are read, so a second split
across micro-batches still gives one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions.text import lenient_int, split_tokens
from flowlane.functions.time import floor_time
from flowlane.operators.aggregates import aggregate_column, count_by, count_rows
from flowlane.operators.transforms import keep_short, token_rows, word_rows
from flowlane.plans.common import HOUR, job_paths
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming.sinks import (
    VersionedResult,
    append_to_table,
    publish_messages,
    read_lines_by_time,
    replace_table_each_batch,
    write_batches_by_time,
    write_each_batch,
)

MAX_SHORT_LENGTH = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "typed_lines"), schema=schemas.TEXT_LINES)


def arrival_window_aggregate(spark: SparkSession, stream: DataFrame, seconds: int,
                             keys: Sequence[str], aggs: Sequence[Column], result: str,
                             checkpoint: str, start_col: str = "batch_time",
                             end_col: str | None = None, clock: str = "received",
                             merge: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Aggregate per epoch-aligned window of the arrival ``clock`` (and ``keys``).

    Each micro-batch stores its partial results in a folder of its own, which a
    replay replaces, and ``merge`` combines the partial results of a window when they are
    read. No state is kept and no row is ever late, in whatever order files arrive.
    """
    window = [start_col, *keys]

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(start_col, floor_time(clock, seconds)).groupBy(*window).agg(
            *aggs).write.mode("overwrite").parquet(f"{result}/micro_batch={batch_id}")

    write_each_batch(stream, checkpoint, store)
    parts = spark.read.parquet(result)
    values = [c for c in parts.columns if c not in (*window, "micro_batch")]
    merged = parts.groupBy(*window).agg(*[
        merge(F.col(c)).alias(c) for c in values])
    if not end_col:
        return merged
    return merged.withColumn(end_col, F.col(start_col) + F.make_dt_interval(secs=F.lit(seconds)))


# ------------------------------------------------------------- stateless

SHORT_LINES_SQL = "SELECT received, value FROM typed_lines WHERE length(value) <= 5"


def short_lines(lines: DataFrame, max_len: int = MAX_SHORT_LENGTH) -> DataFrame:
    """Lines of at most ``max_len`` characters (code points, spaces counted)."""
    return keep_short(lines, "value", max_len).select("received", "value")


def short_lines_stream(spark: SparkSession, data_dir: str, max_len: int = MAX_SHORT_LENGTH,
                       output: str | None = None) -> DataFrame:
    """Short lines of a text stream appended to a result table (exactly once)."""
    paths = job_paths(spark, "short_lines_stream", output)
    append_to_table(short_lines(_lines(spark, data_dir), max_len), paths.result,
                    paths.checkpoint)
    return spark.read.parquet(paths.result)


def short_lines_continuous(spark: SparkSession, data_dir: str,
                           max_len: int = MAX_SHORT_LENGTH,
                           bootstrap_servers: str | None = None, in_topic: str = "lines",
                           out_topic: str = "short_lines", output: str | None = None,
                           ) -> DataFrame:
    """The short-line filter with a continuous trigger (2-second checkpoints).

    Continuous processing needs a source and sink that support it (Kafka). With
    ``bootstrap_servers`` the filter runs topic to topic and keeps running; without
    a broker the stored lines go through the same filter in micro-batches, which
    delivers the same rows.
    """
    paths = job_paths(spark, "short_lines_continuous", output)
    if bootstrap_servers:
        from flowlane.sources.kafka import read_topic

        lines = read_topic(spark, bootstrap_servers, topics=[in_topic]).select(
            F.col("timestamp").alias("received"), F.col("value").cast("string").alias("value"))
        filtered = short_lines(lines, max_len).select(
            F.lit(None).cast("string").alias("key"), "value")
        publish_messages(filtered, paths.checkpoint, out_topic, bootstrap_servers,
                         trigger={"continuous": "2 seconds"})
        return filtered
    append_to_table(short_lines(_lines(spark, data_dir), max_len), paths.result,
                    paths.checkpoint)
    return spark.read.parquet(paths.result)


LINE_INTEGERS_SQL = """
SELECT received, value,
       CASE WHEN regexp_matches(trim(value, ' '), '^[+-]?[0-9]+(\\.[0-9]*)?$')
            THEN TRY_CAST(regexp_extract(trim(value, ' '), '^[+-]?[0-9]+') AS INTEGER)
       END AS number
FROM typed_lines
"""


def line_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line read as an integer; bad text gives NULL instead of failing."""
    lines = read_table(spark, table_path(data_dir, "typed_lines"))
    return lines.select("received", "value", lenient_int("value").alias("number"))


# Tokens split at single spaces with trailing empty tokens dropped (DuckDB).
TOKENS_SQL = """
SELECT received, value,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM typed_lines
"""

SOCKET_WORDS_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time, received,
       CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
       unnest(tokens) AS word
FROM ({TOKENS_SQL})
"""

LINES_PER_BATCH_SQL = """
SELECT to_timestamp(floor(epoch(received))) AS batch_time, value FROM typed_lines
"""

UPPER_LINES_SQL = """
SELECT 'lines_upper' AS topic, CAST(NULL AS VARCHAR) AS key, upper(value) AS value
FROM typed_lines
"""


def line_token_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as one array of its space-separated tokens (trailing empties dropped)."""
    lines = read_table(spark, table_path(data_dir, "typed_lines"))
    return lines.select("received", "value", split_tokens("value").alias("tokens"))


def socket_words(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every token of every line with its position, delivered as batches complete."""
    paths = job_paths(spark, "socket_words", output)
    timed = _lines(spark, data_dir).withColumn("batch_time", floor_time("received", 1))
    rows = token_rows(timed, "value", keep=["batch_time", "received"])
    append_to_table(rows, paths.result, paths.checkpoint)
    return spark.read.parquet(paths.result)


def kafka_publish_upper_lines(spark: SparkSession, data_dir: str, topic: str = "lines_upper",
                              bootstrap_servers: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Publish every line upper-cased, without a key."""
    paths = job_paths(spark, "kafka_publish_upper_lines", output)
    messages = _lines(spark, data_dir).select(F.lit(None).cast("string").alias("key"),
                                              F.upper("value").alias("value"))
    publish_messages(messages, paths.checkpoint, topic, bootstrap_servers, paths.result)
    return spark.read.parquet(paths.result)


def lines_text_per_batch(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Save each one-second batch as text output of its own; read all back."""
    paths = job_paths(spark, "lines_text_per_batch", output)
    write_batches_by_time(_lines(spark, data_dir).select("received", "value"), paths.result,
                          paths.checkpoint, "received", 1, "text")
    return read_lines_by_time(spark, paths.result).select(
        F.timestamp_seconds("batch_second").alias("batch_time"), "value")


# ------------------------------------------------------------- running aggregates

RUNNING_LINE_COUNT_SQL = "SELECT count(*) AS lineCount FROM typed_lines"


def running_line_count(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Lines received so far; the complete result is re-delivered every batch."""
    paths = job_paths(spark, "running_line_count", output)
    counts = count_rows(_lines(spark, data_dir), "lineCount")
    replace_table_each_batch(counts, paths.result, paths.checkpoint)
    return VersionedResult(spark, paths.result).read()


def running_numbers(spark: SparkSession, data_dir: str, aggregate: Callable[[Column], Column],
                    name: str, job: str, output: str | None = None) -> DataFrame:
    """Any aggregate of the integers typed as lines, kept up to date as lines arrive."""
    paths = job_paths(spark, job, output)
    numbers = _lines(spark, data_dir).select(lenient_int("value").alias("n"))
    replace_table_each_batch(aggregate_column(numbers, "n", aggregate, name), paths.result,
                             paths.checkpoint)
    return VersionedResult(spark, paths.result).read()


RUNNING_NUMBER_SUM_SQL = f"""
SELECT CAST(sum(number) AS BIGINT) AS total FROM ({LINE_INTEGERS_SQL})
"""

RUNNING_NUMBER_STDDEV_SQL = f"""
SELECT stddev_samp(number) AS stddev FROM ({LINE_INTEGERS_SQL})
"""


def running_number_sum(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Running sum (BIGINT) of the integers typed as lines; bad lines ignored."""
    return running_numbers(spark, data_dir, lambda c: F.sum(c.cast("bigint")), "total",
                           "running_number_sum", output)


def running_number_stddev(spark: SparkSession, data_dir: str,
                          aggregate: Callable[[Column], Column] = F.stddev_samp,
                          output: str | None = None) -> DataFrame:
    """Running sample standard deviation of the typed integers (any aggregate may
    be passed instead)."""
    return running_numbers(spark, data_dir, aggregate, "stddev", "running_number_stddev",
                           output)


WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM typed_lines)
WHERE word <> '' GROUP BY word
"""


def running_word_counts(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Running count of each word (exact text) over the whole stream."""
    paths = job_paths(spark, "running_word_counts", output)
    counts = count_by(word_rows(_lines(spark, data_dir)), ["word"])
    replace_table_each_batch(counts, paths.result, paths.checkpoint)
    return VersionedResult(spark, paths.result).read()


# ------------------------------------------------------------- per-batch aggregates

WORD_COUNTS_PER_BATCH_SQL = """
SELECT to_timestamp(floor(epoch(received))) AS batch_time, word, count(*) AS count
FROM (SELECT received, unnest(string_split(value, ' ')) AS word FROM typed_lines)
WHERE word <> '' GROUP BY ALL
"""


def word_counts_per_batch(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Count of each word within every one-second batch (no carry-over)."""
    paths = job_paths(spark, "word_counts_per_batch", output)
    return arrival_window_aggregate(
        spark, word_rows(_lines(spark, data_dir), keep=["received"]), 1, ["word"],
        [F.count(F.lit(1)).alias("count")], paths.result, paths.checkpoint)


BATCH_NUMBER_SUM_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time, count(*) AS lines,
       CAST(sum(number) AS BIGINT) AS total
FROM ({LINE_INTEGERS_SQL}) GROUP BY ALL
"""


def batch_number_sum(spark: SparkSession, data_dir: str,
                     output: str | None = None) -> DataFrame:
    """Per one-second batch: its lines and the sum of the integers they hold."""
    paths = job_paths(spark, "batch_number_sum", output)
    numbers = _lines(spark, data_dir).select("received", lenient_int("value").alias("n"))
    return arrival_window_aggregate(
        spark, numbers, 1, [],
        [F.count(F.lit(1)).alias("lines"), F.sum(F.col("n").cast("bigint")).alias("total")],
        paths.result, paths.checkpoint)


CHAR_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(received) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(received) / 10) * 10 + 10) AS window_end,
       CAST(sum(length(value)) AS BIGINT) AS charCount
FROM typed_lines GROUP BY ALL
"""


def processing_time_char_counts(spark: SparkSession, data_dir: str,
                                clock: str | Column = "received",
                                output: str | None = None) -> DataFrame:
    """Characters received per ten seconds of the arrival clock.

    ``clock`` is the clock: a column name, or a column such as
    ``F.current_timestamp()`` (each micro-batch's processing time) for a live job.
    Stored lines default to their recorded arrival time.
    """
    paths = job_paths(spark, "processing_time_char_counts", output)
    lines = _lines(spark, data_dir)
    if isinstance(clock, Column):
        lines, clock = lines.withColumn("clock", clock), "clock"
    return arrival_window_aggregate(
        spark, lines, 10, [], [F.sum(F.length("value").cast("bigint")).alias("charCount")],
        paths.result, paths.checkpoint, start_col="window_start", end_col="window_end",
        clock=clock).select("window_start", "window_end", "charCount")


def hourly_distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02,
                                 output: str | None = None) -> DataFrame:
    """Approximate number of distinct words per hour of arrival (HyperLogLog sketches;
    ``rsd`` is the relative standard deviation of the estimate)."""
    sketch_size = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    paths = job_paths(spark, "hourly_distinct_words_approx", output)
    rows = word_rows(_lines(spark, data_dir), keep=["received"])
    return arrival_window_aggregate(
        spark, rows, HOUR, [], [F.hll_sketch_agg("word", sketch_size).alias("words")],
        paths.result, paths.checkpoint, start_col="window_start", end_col="window_end",
        merge=F.hll_union_agg,
    ).select("window_start", "window_end",
             F.hll_sketch_estimate("words").alias("distinct_words"))
