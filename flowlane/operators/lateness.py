"""What a watermarked stream does with late data, evaluated over stored arrivals.

A stream's watermark is the largest event time seen so far minus a delay; rows
behind it are dropped and windows before it close. Which rows a stream drops
depends on how arrivals were cut into batches. Given an arrival-batch column,
these operators compute exactly what a stream fed those batches would keep, drop
and emit, so late data can be audited, quarantined or replayed as a table job.

Watermarks need a running maximum over the ordered batches. It is computed as a
two-level scan: batches are grouped into blocks, each block runs its own maximum in
its own task, and only one row per block goes through the ordered pass over blocks.
No task holds every batch, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time
from flowlane.session import job_folder

# Batches per block of the two-level running maximum.
BATCHES_PER_BLOCK = 4096


def _minus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(seconds * 1_000_000)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back: later steps read
    the stored copy instead of recomputing it from the input each time, and Spark knows
    its size when it plans their joins."""
    path = job_folder(df.sparkSession, "lateness")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_watermarks(df: DataFrame, batch_col: str, batch_seconds: int, time_col: str,
                     delay_seconds: float, lag: int = 1) -> DataFrame:
    """One row per non-empty arrival batch with its watermarks.

    Columns: ``batch_col``, ``rows`` (all rows), ``min_time``, ``max_time``,
    ``mean_epoch_seconds`` (over non-NULL times), ``max_time_through`` (largest time in
    this and all earlier batches), ``watermark`` (that minus the delay),
    ``max_time_before`` (largest time in batches at least ``lag`` positions earlier)
    and ``late_watermark`` (that minus the delay), the watermark rows of the batch
    are judged by. Batch values must be epoch aligned to ``batch_seconds``.

    The result is a stored table, so a join of all rows with it broadcasts it while it is
    small, instead of shuffling the rows by batch.
    """
    t = F.col(time_col)
    batches = materialize(
        df.groupBy(batch_col)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(t).alias("min_time"),
             F.max(t).alias("max_time"),
             F.avg(F.unix_micros(t) / 1e6).alias("mean_epoch_seconds")))
    return materialize(
        watermarks_of_batches(batches, batch_col, batch_seconds, delay_seconds, lag))


def watermarks_of_batches(batches: DataFrame, batch_col: str, batch_seconds: int,
                          delay_seconds: float, lag: int = 1) -> DataFrame:
    """Add the running watermarks to a table of batches with their ``max_time``
    (one row per batch; see ``batch_watermarks`` for the added columns)."""
    if lag < 1:
        raise ValueError("lag must be at least 1")
    batches = batches.withColumn(
        "_block", floor_time(batch_col, batch_seconds * BATCHES_PER_BLOCK))
    in_block = Window.partitionBy("_block").orderBy(batch_col)
    batches = (batches
               .withColumn("_pos", F.row_number().over(in_block))
               .withColumn("_run", F.max("max_time").over(
                   in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    blocks = (batches.groupBy("_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.max("max_time").alias("_block_max")))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.max("_block_max").over(earlier).alias("_before_block"))
    indexed = (batches.join(blocks, "_block")
               .select("*", (F.col("_offset") + F.col("_pos")).alias("_index"),
                       F.greatest("_before_block", "_run").alias("max_time_through")))
    lagged = indexed.select((F.col("_index") + lag).alias("_index"),
                            F.col("max_time_through").alias("max_time_before"))
    out = indexed.join(lagged, "_index", "left")
    kept = [c for c in batches.columns if not c.startswith("_")]
    return out.select(
        *kept, "max_time_through",
        _minus_seconds(F.col("max_time_through"), delay_seconds).alias("watermark"),
        "max_time_before",
        _minus_seconds(F.col("max_time_before"), delay_seconds).alias("late_watermark"))


def final_watermark(df: DataFrame, time_col: str, delay_seconds: float) -> Column:
    """The watermark after the last batch (largest time minus the delay), as a
    scalar subquery usable in expressions of the same plan."""
    return df.agg(_minus_seconds(F.max(time_col), delay_seconds)).scalar()


def with_window(df: DataFrame, time_col: str, length_s: int) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window holding each row."""
    start = floor_time(time_col, length_s)
    return df.select("*", start.alias("window_start"),
                     F.timestamp_micros(F.unix_micros(start)
                                        + F.lit(length_s * 1_000_000)).alias("window_end"))


def late_flag(window_end: Column, late_watermark: Column) -> Column:
    """A row is late when its window ended at or before the watermark in force."""
    return F.coalesce(window_end <= late_watermark, F.lit(False))


def replay_watermarked_windows(arrivals: DataFrame, batch_col: str, batch_seconds: int,
                               time_col: str, delay_seconds: float, window_seconds: int,
                               keys: list[str], value_col: str | None,
                               result_col: str) -> DataFrame:
    """What an append-mode stream of watermarked tumbling windows emits, given the
    arrival batch of every row.

    A row of batch N is dropped when its window ended at or before the watermark of
    batches up to N-1; a window is emitted once the final watermark reaches its end.
    ``value_col`` is summed (NULL when all values are NULL), or rows are counted when
    it is None.

    The input is read once: rows are aggregated per (batch, window, keys), keeping
    each group's largest time, and that stored partial result (bounded by batches x
    windows x keys, not by rows) yields the batch watermarks, the final watermark and
    the kept totals.
    """
    timed = with_window(arrivals.where(F.col(time_col).isNotNull()), time_col, window_seconds)
    part = F.sum(value_col) if value_col else F.count(F.lit(1))
    partial = materialize(
        timed.groupBy(batch_col, "window_start", "window_end", *keys)
        .agg(part.alias("_part"), F.max(time_col).alias("_max_time")))
    batches = partial.groupBy(batch_col).agg(F.max("_max_time").alias("max_time"))
    # Batches without a timed row are left out: with a lag of one they change no
    # watermark, and they have no rows to judge.
    marks = watermarks_of_batches(batches, batch_col, batch_seconds, delay_seconds).select(
        batch_col, "late_watermark")
    last = final_watermark(partial, "_max_time", delay_seconds)
    kept = (partial.where(F.col("window_end") <= last)
            .join(marks, batch_col)
            .where(~late_flag(F.col("window_end"), F.col("late_watermark"))))
    return (kept.groupBy("window_start", "window_end", *keys)
            .agg(F.sum("_part").alias(result_col)))
