"""Color-event jobs: ``millis, color`` lines, event-time windows and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time
from flowlane.operators.lateness import (
    batch_watermarks,
    late_flag,
    replay_watermarked_windows,
    with_window,
)
from flowlane.operators.records import parse_epoch_events
from flowlane.plans.common import job_paths
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming.sinks import VersionedResult, replace_table_each_batch

WINDOW_SECONDS = 2
DELAY_SECONDS = 2

# Parsed color events (DuckDB, over table color_lines).
COLOR_EVENTS_SQL = """
WITH s AS (
  SELECT received, value, regexp_extract(value, '^([+-]?[0-9]+),', 1) AS ms
  FROM color_lines)
SELECT received, make_timestamp(TRY_CAST(ms AS BIGINT) * 1000) AS created,
       substr(value, length(ms) + 2) AS color
FROM s WHERE ms <> '' AND abs(TRY_CAST(ms AS BIGINT)) <= 9223372036854775
"""

COLOR_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(created) / 2) * 2) AS window_start,
       to_timestamp(floor(epoch(created) / 2) * 2 + 2) AS window_end,
       color, count(*) AS count
FROM ({COLOR_EVENTS_SQL}) GROUP BY ALL
"""


# What the watermarked count emits for 2-second arrival batches, by a plain running
# maximum over all batches (DuckDB, over table color_lines).
WATERMARK_COUNTS_SQL = """
WITH l AS (
  SELECT received, value, to_timestamp(floor(epoch(received) / 2) * 2) AS batch_start,
         regexp_extract(value, '^([+-]?[0-9]+),', 1) AS ms
  FROM color_lines),
p AS (
  SELECT *,
         CASE WHEN ms <> '' AND abs(TRY_CAST(ms AS BIGINT)) <= 9223372036854775
              THEN make_timestamp(TRY_CAST(ms AS BIGINT) * 1000) END AS created,
         substr(value, length(ms) + 2) AS color
  FROM l),
b AS (SELECT batch_start, max(created) AS mx FROM p GROUP BY batch_start),
w AS (SELECT batch_start,
             max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING
                           AND 1 PRECEDING) - INTERVAL 2 SECOND AS late_wm
      FROM b),
e AS (SELECT p.*, w.late_wm,
             make_timestamp(CAST(floor(epoch_us(created) / 2000000) * 2000000 AS BIGINT)) AS ws
      FROM p JOIN w USING (batch_start) WHERE created IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 2 SECOND AS window_end, color, count(*) AS count
FROM e
WHERE (late_wm IS NULL OR ws + INTERVAL 2 SECOND > late_wm)
  AND ws + INTERVAL 2 SECOND <= (SELECT max(created) - INTERVAL 2 SECOND FROM p)
GROUP BY ALL
"""


def color_lines_parse(spark: SparkSession, data_dir: str, trim_color: bool = False) -> DataFrame:
    """Event time and color of each ``millis, color`` line; others are dropped."""
    lines = read_table(spark, table_path(data_dir, "color_lines"))
    return parse_epoch_events(lines, trim_label=trim_color).select("received", "created", "color")


def color_counts_complete(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Events per color per 2-second window over the whole stream, late ones too."""
    paths = job_paths(spark, "color_counts_complete", output)
    events = parse_epoch_events(stream_table(spark, table_path(data_dir, "color_lines"),
                                                 schema=schemas.TEXT_LINES))
    w = F.window("created", f"{WINDOW_SECONDS} seconds")
    counts = (events.groupBy(w.alias("w"), "color").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "color", "count"))
    replace_table_each_batch(counts, paths.result, paths.checkpoint)
    return VersionedResult(spark, paths.result).read()


def watermarked_color_counts(stream: DataFrame, delay_s: int = DELAY_SECONDS,
                             window_s: int = WINDOW_SECONDS) -> DataFrame:
    """The streaming form: counts per color per window behind a watermark. In
    append mode each window is emitted once when it closes and its state dropped."""
    w = F.window("created", f"{window_s} seconds")
    return (stream.withWatermark("created", f"{delay_s} seconds")
            .groupBy(w.alias("w"), "color").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "color", "count"))


def color_watermark_counts(spark: SparkSession, data_dir: str, delay_s: int = DELAY_SECONDS,
                           window_s: int = WINDOW_SECONDS,
                           batch_s: int = WINDOW_SECONDS) -> DataFrame:
    """What the watermarked append-mode count emits when arrivals come in batches of
    ``batch_s`` seconds: late events dropped, only closed windows emitted."""
    events = _color_batches(spark, data_dir, batch_s)
    return replay_watermarked_windows(events, "batch_start", batch_s, "created", delay_s,
                                      window_s, ["color"], None, "count")


# Per parsed color event: the watermark in force for its 2-second arrival batch and
# whether its window had closed (DuckDB, over table color_lines).
COLOR_LATE_AUDIT_SQL = WATERMARK_COUNTS_SQL.split("SELECT ws AS window_start")[0] + """
SELECT batch_start, received, created, color, late_wm AS watermark,
       coalesce(ws + INTERVAL 2 SECOND <= late_wm, false) AS dropped
FROM e
"""

# The parsed events that the watermarked count drops (DuckDB, over table color_lines).
LATE_COLORS_SQL = WATERMARK_COUNTS_SQL.split("SELECT ws AS window_start")[0] + """
SELECT received, created, color, ws AS window_start, ws + INTERVAL 2 SECOND AS window_end
FROM e WHERE ws + INTERVAL 2 SECOND <= late_wm
"""

COLOR_WATERMARK_PROGRESS_SQL = """
WITH l AS (
  SELECT to_timestamp(floor(epoch(received) / 2) * 2) AS batch_start,
         regexp_extract(value, '^([+-]?[0-9]+),', 1) AS ms
  FROM color_lines),
p AS (
  SELECT batch_start,
         CASE WHEN ms <> '' AND abs(TRY_CAST(ms AS BIGINT)) <= 9223372036854775
              THEN make_timestamp(TRY_CAST(ms AS BIGINT) * 1000) END AS created
  FROM l),
b AS (SELECT batch_start, count(*) AS lines, count(created) AS events,
             max(created) AS max_created FROM p GROUP BY batch_start)
SELECT batch_start, lines, events, max_created,
       max(max_created) OVER (ORDER BY batch_start) - INTERVAL 2 SECOND AS watermark
FROM b
"""


def _color_batches(spark: SparkSession, data_dir: str, batch_s: int) -> DataFrame:
    lines = read_table(spark, table_path(data_dir, "color_lines")).withColumn(
        "batch_start", floor_time("received", batch_s))
    return parse_epoch_events(lines, drop_unparsed=False)


def color_late_audit(spark: SparkSession, data_dir: str, delay_s: int = DELAY_SECONDS,
                     window_s: int = WINDOW_SECONDS,
                     batch_s: int = WINDOW_SECONDS) -> DataFrame:
    """For each parsed color event: its arrival batch, the watermark in force for
    that batch, and whether the watermarked count drops it (its window had ended at
    or before that watermark)."""
    events = _color_batches(spark, data_dir, batch_s)
    marks = batch_watermarks(events, "batch_start", batch_s, "created", delay_s).select(
        "batch_start", F.col("late_watermark").alias("watermark"))
    timed = with_window(events.where(F.col("created").isNotNull()), "created", window_s)
    return timed.join(marks, "batch_start").select(
        "batch_start", "received", "created", "color", "watermark",
        late_flag(F.col("window_end"), F.col("watermark")).alias("dropped"))


def late_color_quarantine(spark: SparkSession, data_dir: str, delay_s: int = DELAY_SECONDS,
                          window_s: int = WINDOW_SECONDS, batch_s: int = WINDOW_SECONDS,
                          output: str | None = None) -> DataFrame:
    """The color events that the watermarked count drops, with the window each missed.

    They are written to a side table beside the count's emitted windows, so every parsed
    event is in an emitted window, in the side table, or in a window that is still open.
    """
    paths = job_paths(spark, "late_color_quarantine", output)
    side = paths.side("late")
    color_watermark_counts(spark, data_dir, delay_s, window_s, batch_s).write.mode(
        "overwrite").parquet(paths.result)
    events = _color_batches(spark, data_dir, batch_s)
    marks = batch_watermarks(events, "batch_start", batch_s, "created", delay_s).select(
        "batch_start", "late_watermark")
    timed = with_window(events.where(F.col("created").isNotNull()), "created", window_s)
    (timed.join(marks, "batch_start")
     .where(late_flag(F.col("window_end"), F.col("late_watermark")))
     .select("received", "created", "color", "window_start", "window_end")
     .write.mode("overwrite").parquet(side))
    return spark.read.parquet(side)


def color_watermark_progress(spark: SparkSession, data_dir: str,
                             delay_s: int = DELAY_SECONDS,
                             batch_s: int = WINDOW_SECONDS) -> DataFrame:
    """Per 2-second arrival batch of color lines: lines, parsed events, the largest
    event time and the watermark after the batch."""
    events = _color_batches(spark, data_dir, batch_s)
    marks = batch_watermarks(events, "batch_start", batch_s, "created", delay_s)
    counts = events.groupBy("batch_start").agg(F.count("created").alias("events"))
    return marks.join(counts, "batch_start").select(
        "batch_start", F.col("rows").alias("lines"), "events",
        F.col("max_time").alias("max_created"), "watermark")
