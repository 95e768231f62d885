"""Purchase-stream jobs: windowed quantities, leaderboards, late data, replays.

Purchases are ``id, time, item, quantity, received`` events. ``time`` is when the
purchase happened, ``received`` when it arrived; re-delivered copies repeat a row.
Items are compared as exact text and a NULL item is a group of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time
from flowlane.operators.lateness import (
    batch_watermarks,
    late_flag,
    replay_watermarked_windows,
    with_window,
)
from flowlane.operators.windows import (
    leaderboard_order,
    slide_sums,
    top_per_window,
    window_sums,
    windows_from_slide_sums,
)
from flowlane.plans.common import DAY, HOUR, MINUTE, job_paths
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stage_by_time, stream_table, table_path
from flowlane.streaming.sinks import (
    VersionedResult,
    append_to_table,
    merge_result_each_batch,
    replace_table_each_batch,
    write_each_batch,
)

PURCHASE_COLUMNS = ["id", "time", "item", "quantity", "received"]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "purchases"), schema=schemas.PURCHASES)


# ------------------------------------------------------------- windowed totals

# Total quantity per 24-hour window sliding hourly (DuckDB, over table purchases).
SLIDING_TOTALS_SQL = """
SELECT to_timestamp((floor(epoch(time) / 3600) - h) * 3600) AS window_start,
       to_timestamp((floor(epoch(time) / 3600) - h + 24) * 3600) AS window_end,
       CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM purchases, range(24) r(h)
WHERE time IS NOT NULL
GROUP BY ALL
"""


def sliding_window_job(stream: DataFrame, result: str, checkpoint: str, total_col: str,
                       keys: Sequence[str], finish: Callable[[DataFrame], DataFrame],
                       length_s: int = DAY, slide_s: int = HOUR) -> None:
    """Sliding-window quantity totals kept up to date as purchases stream in.

    The stream keeps one partial sum per slide (hour) and key in state; after each
    batch the complete set of partial sums (hours x keys, however many purchases fed
    them) is expanded into its windows, passed through ``finish`` and written to
    ``result`` as its next version.
    """
    partials = slide_sums(stream, "time", "quantity", slide_s, keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = windows_from_slide_sums(batch, total_col, length_s, slide_s, keys)
        VersionedResult(totals.sparkSession, result).publish(finish(totals), batch_id)

    write_each_batch(partials, checkpoint, publish, "complete")


def purchases_sliding_totals(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Total quantity per one-day window sliding hourly, kept up to date as purchases
    stream in (complete mode: every batch re-delivers the whole result)."""
    paths = job_paths(spark, "purchases_sliding_totals", output)
    sliding_window_job(_purchases(spark, data_dir), paths.result, paths.checkpoint,
                       "totalQuantity", [], lambda df: df)
    return VersionedResult(spark, paths.result).read()


# Quantity per item per UTC day (DuckDB, over table purchases).
DAILY_ITEM_TOTALS_SQL = """
SELECT to_timestamp(floor(epoch(time) / 86400) * 86400) AS window_start,
       to_timestamp((floor(epoch(time) / 86400) + 1) * 86400) AS window_end,
       item, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM purchases
WHERE time IS NOT NULL
GROUP BY ALL
"""

# Quantity per item per 24-hour window sliding hourly (DuckDB, over table purchases).
SLIDING_ITEM_TOTALS_SQL = """
SELECT to_timestamp((floor(epoch(time) / 3600) - h) * 3600) AS window_start,
       to_timestamp((floor(epoch(time) / 3600) - h + 24) * 3600) AS window_end,
       item, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM purchases, range(24) r(h)
WHERE time IS NOT NULL
GROUP BY ALL
"""


def leaderboard_job(spark: SparkSession, input_path: str, output_path: str,
                    length_s: int = DAY, slide_s: int = HOUR) -> DataFrame:
    """Quantity per item per window, delivered sorted by window start and then by
    quantity descending (NULL last), as a result table at ``output_path``."""
    paths = job_paths(spark, "leaderboard", output_path)
    stream = stream_table(spark, input_path, schema=schemas.PURCHASES)
    order = leaderboard_order("total_qty")
    if slide_s == length_s:
        totals = window_sums(stream, "time", "quantity", "total_qty", length_s,
                             keys=["item"])
        replace_table_each_batch(totals, paths.result, paths.checkpoint, order_by=order)
    else:
        sliding_window_job(stream, paths.result, paths.checkpoint, "total_qty", ["item"],
                           lambda df: df.orderBy(*order), length_s, slide_s)
    return VersionedResult(spark, paths.result).read().orderBy(*order)


def daily_item_leaderboard(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Quantity sold per item per day, sorted by day then quantity descending."""
    paths = job_paths(spark, "daily_item_leaderboard", output)
    return leaderboard_job(spark, table_path(data_dir, "purchases"), paths.root, DAY, DAY)


def hourly_sliding_item_leaderboard(spark: SparkSession, data_dir: str,
                                    output: str | None = None) -> DataFrame:
    """Quantity sold per item over 24 hours, refreshed hourly, sorted by window start
    then quantity descending."""
    paths = job_paths(spark, "hourly_sliding_item_leaderboard", output)
    return leaderboard_job(spark, table_path(data_dir, "purchases"), paths.root, DAY, HOUR)


def _top_items_job(spark: SparkSession, data_dir: str, job: str, length_s: int,
                   slide_s: int, k: int, rank_col: str | None,
                   output: str | None) -> DataFrame:
    paths = job_paths(spark, job, output)

    def top(totals: DataFrame) -> DataFrame:
        # Ranking is not a streaming operator; it runs on each complete result.
        return top_per_window(totals, "total_qty", k, rank_col)

    if slide_s != length_s:
        sliding_window_job(_purchases(spark, data_dir), paths.result, paths.checkpoint,
                           "total_qty", ["item"], top, length_s, slide_s)
        return VersionedResult(spark, paths.result).read()
    totals = window_sums(_purchases(spark, data_dir), "time", "quantity", "total_qty",
                         length_s, slide_s, keys=["item"])

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        VersionedResult(spark, paths.result).publish(top(batch), batch_id)

    write_each_batch(totals, paths.checkpoint, rank_batch, "complete")
    return VersionedResult(spark, paths.result).read()


# Best-selling item(s) per UTC day, ties kept (DuckDB, over table purchases).
DAILY_TOP_ITEM_SQL = f"""
WITH t AS ({DAILY_ITEM_TOTALS_SQL})
SELECT window_start, window_end, item, total_qty FROM t
WHERE total_qty IS NOT NULL
QUALIFY rank() OVER (PARTITION BY window_start ORDER BY total_qty DESC) = 1
"""

# Top three items per sliding 24-hour window, ties kept (DuckDB, over purchases).
SLIDING_TOP3_SQL = f"""
WITH t AS ({SLIDING_ITEM_TOTALS_SQL})
SELECT window_start, window_end, item, total_qty,
       CAST(rank() OVER (PARTITION BY window_start ORDER BY total_qty DESC) AS INT) AS rank
FROM t WHERE total_qty IS NOT NULL
QUALIFY rank <= 3
"""


def daily_top_item(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The best-selling item(s) of each day; tied leaders are all kept."""
    return _top_items_job(spark, data_dir, "daily_top_item", DAY, DAY, 1, None, output)


def sliding_top3_items(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """The top three items of every 24-hour window sliding hourly, ties kept."""
    return _top_items_job(spark, data_dir, "sliding_top3_items", DAY, HOUR, 3, "rank", output)


# ------------------------------------------------------------- late data

def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with the UTC hour of arrival, the batch a live stream cut them into."""
    return read_table(spark, table_path(data_dir, "purchases")).withColumn(
        "batch_start", floor_time("received", HOUR))


def _hourly_watermarks(arrivals: DataFrame, delay_s: float, lag: int = 1) -> DataFrame:
    return batch_watermarks(arrivals, "batch_start", HOUR, "time", delay_s, lag)


# Purchases with their hourly arrival batch and the watermarks of that batch, by a
# plain running maximum over all batches (DuckDB, over table purchases).
_HOURLY_MARKS_SQL = """
WITH a AS (SELECT *, to_timestamp(floor(epoch(received) / 3600) * 3600) AS batch_start
           FROM purchases),
b AS (SELECT batch_start, count(*) AS rows, min(time) AS min_time, max(time) AS max_time,
             avg(epoch(time)) AS mean_epoch_seconds FROM a GROUP BY batch_start),
w AS (SELECT *, max(max_time) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND CURRENT ROW) AS through,
             max(max_time) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND 1 PRECEDING) AS before
      FROM b)
"""

WATERMARKED_DAILY_TOTALS_SQL = _HOURLY_MARKS_SQL + """
, e AS (SELECT a.*, to_timestamp(floor(epoch(time) / 86400) * 86400) AS ws,
               w.before - INTERVAL 10 MINUTE AS late_wm
        FROM a JOIN w USING (batch_start) WHERE time IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, item,
       CAST(sum(quantity) AS BIGINT) AS total_qty
FROM e
WHERE (late_wm IS NULL OR ws + INTERVAL 1 DAY > late_wm)
  AND ws + INTERVAL 1 DAY <= (SELECT max(time) - INTERVAL 10 MINUTE FROM purchases)
GROUP BY ALL
"""

LATE_QUARANTINE_SQL = _HOURLY_MARKS_SQL + """
SELECT id, time, item, quantity, received,
       CASE WHEN time IS NULL THEN 'no_time' ELSE 'late' END AS reason
FROM a JOIN w USING (batch_start)
WHERE time IS NULL
   OR to_timestamp(floor(epoch(time) / 86400) * 86400) + INTERVAL 1 DAY
      <= w.before - INTERVAL 10 MINUTE
"""

LATE_AUDIT_SQL = _HOURLY_MARKS_SQL + """
SELECT batch_start, id, time, w.before AS max_time_before,
       w.before - INTERVAL 10 MINUTE AS watermark,
       coalesce(time <= w.before - INTERVAL 10 MINUTE, false) AS late
FROM a JOIN w USING (batch_start) WHERE time IS NOT NULL
"""

WATERMARK_PROGRESS_SQL = _HOURLY_MARKS_SQL + """
SELECT batch_start, rows, min_time, max_time, mean_epoch_seconds,
       through - INTERVAL 10 MINUTE AS watermark
FROM w
"""

UPDATE_CHANGES_SQL = """
WITH a AS (SELECT *, to_timestamp(floor(epoch(received) / 3600) * 3600) AS batch_start
           FROM purchases),
g AS (SELECT batch_start, item, count(*) AS n, sum(quantity) AS q FROM a GROUP BY ALL)
SELECT batch_start, item, sum(n) OVER (PARTITION BY item ORDER BY batch_start) AS rows,
       CAST(sum(q) OVER (PARTITION BY item ORDER BY batch_start) AS BIGINT) AS total_qty
FROM g
"""

ALL_PURCHASES_SQL = "SELECT id, time, item, quantity, received FROM purchases"

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT id, time, item, quantity, received FROM purchases"


def item_daily_totals_watermarked(spark: SparkSession, data_dir: str,
                                  delay_minutes: float = 10) -> DataFrame:
    """Daily quantity per item as a watermarked append-mode stream emits it.

    Arrivals are cut into hourly batches. A row is dropped when its day ended at or
    before the watermark of the previous batches; a day is emitted once the final
    watermark passes its end, and later days are never emitted.
    """
    return replay_watermarked_windows(_arrivals(spark, data_dir), "batch_start", HOUR, "time",
                                      delay_minutes * MINUTE, DAY, ["item"], "quantity",
                                      "total_qty")


def late_purchase_quarantine(spark: SparkSession, data_dir: str, delay_minutes: float = 10,
                             output: str | None = None) -> DataFrame:
    """The purchases a watermarked daily aggregation drops, with the reason:
    ``late`` (its day had closed behind the watermark) or ``no_time``.

    They are written to ``quarantine`` beside the daily totals (``totals``) in the job's folder.
    """
    paths = job_paths(spark, "late_purchase_quarantine", output)
    item_daily_totals_watermarked(spark, data_dir, delay_minutes).write.parquet(paths.side("totals"))
    delay = delay_minutes * MINUTE
    arrivals = _arrivals(spark, data_dir)
    marks = _hourly_watermarks(arrivals, delay).select("batch_start", "late_watermark")
    timed = with_window(arrivals.where(F.col("time").isNotNull()), "time", DAY)
    late = (timed.join(marks, "batch_start")
            .where(late_flag(F.col("window_end"), F.col("late_watermark")))
            .select(*PURCHASE_COLUMNS, F.lit("late").alias("reason")))
    untimed = arrivals.where(F.col("time").isNull()).select(
        *PURCHASE_COLUMNS, F.lit("no_time").alias("reason"))
    late.unionByName(untimed).write.parquet(paths.side("quarantine"))
    return spark.read.parquet(paths.side("quarantine"))


def purchase_late_audit(spark: SparkSession, data_dir: str, delay_minutes: float = 10,
                        lag: int = 1) -> DataFrame:
    """For each arriving purchase: the largest event time seen at least ``lag``
    batches before its own, the watermark that gives, and whether the purchase's
    time is at or behind it."""
    arrivals = _arrivals(spark, data_dir)
    marks = _hourly_watermarks(arrivals, delay_minutes * MINUTE, lag).select(
        "batch_start", "max_time_before", F.col("late_watermark").alias("watermark"))
    return (arrivals.where(F.col("time").isNotNull()).join(marks, "batch_start")
            .select("batch_start", "id", "time", "max_time_before", "watermark",
                    F.coalesce(F.col("time") <= F.col("watermark"), F.lit(False))
                    .alias("late")))


def purchase_watermark_progress(spark: SparkSession, data_dir: str,
                                delay_minutes: float = 10) -> DataFrame:
    """Per hourly arrival batch: rows, event-time min, max and mean, and the
    watermark after the batch."""
    marks = _hourly_watermarks(_arrivals(spark, data_dir), delay_minutes * MINUTE)
    return marks.select("batch_start", "rows", "min_time", "max_time",
                        "mean_epoch_seconds", "watermark")


def item_totals_update_changes(spark: SparkSession, data_dir: str,
                               purchases: DataFrame | None = None, trigger: dict | None = None,
                               output: str | None = None) -> DataFrame:
    """Running rows and quantity per item: per hour of arrival, the items it touched with
    their new totals.

    The stream (``purchases``, default: the stored ones) runs in update mode: each batch
    emits the sums of the items and arrival hours that it touched, and these are merged into
    the result table. The running totals then scan one row per item and hour.
    """
    paths = job_paths(spark, "item_totals_update_changes", output)
    stream = _purchases(spark, data_dir) if purchases is None else purchases
    touched = stream.groupBy(floor_time("received", HOUR).alias("batch_start"), "item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    merge_result_each_batch(touched, paths.result, paths.checkpoint, ["batch_start", "item"], trigger)
    so_far = Window.partitionBy("item").orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return VersionedResult(spark, paths.result).read().select(
        "batch_start", "item", F.sum("n").over(so_far).alias("rows"), F.sum("q").over(so_far).alias("total_qty"))


def watermarked_daily_totals(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """The streaming form of ``item_daily_totals_watermarked``: daily quantity per
    item behind an event-time watermark. In append mode each day is emitted once,
    when the watermark passes its end, and its state is then dropped."""
    return window_sums(stream.withWatermark("time", delay), "time", "quantity", "total_qty",
                       DAY, keys=["item"])


# ------------------------------------------------------------- streaming state

# Rows and quantity per item over the whole table (DuckDB, over table purchases).
ITEM_TOTALS_SQL = """
SELECT item, count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM purchases GROUP BY item
"""


def running_item_totals(stream: DataFrame) -> DataFrame:
    """Rows and quantity per item over everything received so far."""
    return stream.groupBy("item").agg(F.count(F.lit(1)).alias("rows"),
                                      F.sum("quantity").alias("total_qty"))


def item_totals_catch_up(spark: SparkSession, source: str, result: str, checkpoint: str,
                         files_per_trigger: int = 1, state_partitions: int = 16) -> None:
    """One catch-up run of the running per-item totals over a watched folder of
    purchase files, a bounded number of files per batch.

    Run it again on the same checkpoint after more files arrive (or after a stop or
    a failure): it reads only files it has not committed, and the result table ends
    equal to an unbroken run.

    The state has one row per item, in ``state_partitions`` partitions. In every batch the task
    of each partition reports to Spark's driver with a counter for each partition, so what the
    driver receives grows with the square of their number.
    """
    schema = read_table(spark, source).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", str(files_per_trigger)).parquet(source))
    replace_table_each_batch(running_item_totals(stream), result, checkpoint,
                             state_partitions=state_partitions)


def purchases_backfill_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                              files_per_trigger: int = 1) -> DataFrame:
    """Replay the stored purchase table through a stream into a result table.

    The table is staged as files per UTC day of arrival and read back taking at most
    ``files_per_trigger`` files per batch, so each batch is a bounded slice.
    """
    paths = job_paths(spark, "purchases_backfill_stream", output)
    purchases = read_table(spark, table_path(data_dir, "purchases"))
    staged = paths.side("staged")
    stage_by_time(purchases, staged, "received", DAY)
    stream = (spark.readStream.schema(purchases.schema)
              .option("maxFilesPerTrigger", str(files_per_trigger)).parquet(staged))
    append_to_table(stream.select(*PURCHASE_COLUMNS), paths.result, paths.checkpoint)
    return spark.read.parquet(paths.result)


def purchases_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Drop re-delivered copies: one row per purchase id.

    Copies are identical. Each micro-batch stores its distinct purchases in a folder of
    its own, which a replay replaces, and reading joins them by id. The partial
    aggregation collapses copies inside each task before either shuffle. No ids are
    kept in state, so none can be dropped for arriving late.
    """
    paths = job_paths(spark, "purchases_dedup", output)
    rest = [c for c in PURCHASE_COLUMNS if c != "id"]

    def distinct(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.any_value(F.struct(*rest)).alias("row")).select(
            "id", *[F.col(f"row.{c}").alias(c) for c in rest]).select(*PURCHASE_COLUMNS)

    def store(batch: DataFrame, batch_id: int) -> None:
        distinct(batch).write.mode("overwrite").parquet(f"{paths.result}/micro_batch={batch_id}")

    write_each_batch(_purchases(spark, data_dir), paths.checkpoint, store)
    return distinct(spark.read.parquet(paths.result))


# Rows and quantity per (day, item) (DuckDB, over table purchases).
DAILY_ITEM_ROWS_SQL = """
SELECT to_timestamp(floor(epoch(time) / 86400) * 86400) AS window_start,
       to_timestamp((floor(epoch(time) / 86400) + 1) * 86400) AS window_end,
       item, CAST(sum(quantity) AS BIGINT) AS total_qty, count(*) AS rows
FROM purchases
WHERE time IS NOT NULL
GROUP BY ALL
"""


def item_daily_totals_upsert(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Daily totals per item in update mode, merged by (day, item) into a keyed
    result table: new keys are inserted, changed ones replaced."""
    paths = job_paths(spark, "item_daily_totals_upsert", output)
    totals = window_sums(_purchases(spark, data_dir), "time", "quantity", "total_qty",
                         DAY, keys=["item"], extra=[F.count(F.lit(1)).alias("rows")])
    merge_result_each_batch(totals, paths.result, paths.checkpoint, ["window_start", "item"])
    return VersionedResult(spark, paths.result).read().select("window_start", "window_end", "item", "total_qty",
                                                              "rows")


def item_quantity_quantiles_approx(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quantity per item.

    Percentile sketches are merged map-side, so a hot item costs one sketch per
    task, not a shuffle of all its rows. Rank error is at most n / ``accuracy``.
    """
    purchases = read_table(spark, table_path(data_dir, "purchases"))
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return (purchases.groupBy("item")
            .agg(F.count("quantity").alias("rows"), q.alias("_q"))
            .where(F.col("rows") > 0)
            .select("item", "rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def purchase_arrival_delays(spark: SparkSession, data_dir: str, delay_minutes: float = 10,
                            accuracy: int = 10000) -> DataFrame:
    """How late purchases arrive, per UTC day of event time: rows, rows arriving
    more than ``delay_minutes`` after their event time (what a watermark of that delay
    would risk dropping), mean and largest delay in seconds, and approximate 50th,
    90th and 99th percentile delays (rank error at most rows / ``accuracy``). Used
    to choose a watermark delay. Rows without an event time are left out."""
    purchases = read_table(spark, table_path(data_dir, "purchases")).where(
        F.col("time").isNotNull())
    delay = (F.unix_micros("received") - F.unix_micros("time")) / 1e6
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (purchases.groupBy(floor_time("time", DAY).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > delay_minutes * MINUTE, 1)).alias("late_rows"),
                 F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"),
                 q.alias("_q"))
            .select("day", "rows", "late_rows", "mean_delay_s", "max_delay_s",
                    F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p90_delay_s"),
                    F.col("_q")[2].alias("p99_delay_s")))


# Items that sell over three times their hourly rate of the day before (DuckDB, over purchases).
DEMAND_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT ON (id) time_bucket(INTERVAL 1 HOUR, time) AS h,
                  lower(trim(item)) AS item, coalesce(quantity, 0) AS quantity
           FROM purchases WHERE time IS NOT NULL AND item IS NOT NULL),
t AS (SELECT item, h, CAST(sum(quantity) AS BIGINT) AS units FROM p GROUP BY ALL),
w AS (SELECT *, min(h) OVER (PARTITION BY item) AS first_h,
             CAST(sum(units) OVER (PARTITION BY item ORDER BY h RANGE BETWEEN INTERVAL 24 HOUR PRECEDING
                                   AND INTERVAL 1 HOUR PRECEDING) AS BIGINT) AS prior_units
      FROM t)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, item, units, prior_units
FROM w WHERE first_h <= h - INTERVAL 24 HOUR AND prior_units > 0 AND units * 24 > 3 * prior_units
"""


def demand_alerts(hourly: DataFrame, factor: float = 3, hours: int = 24) -> DataFrame:
    """Hours in which an item sold over ``factor`` times its mean hourly units of the
    ``hours`` before, from ``item``, ``hour`` and ``units`` (one row per hour with sales)."""
    clock = Window.partitionBy("item").orderBy(F.unix_seconds("hour"))
    before = clock.rangeBetween(-hours * HOUR, -HOUR)
    judged = hourly.select(
        F.col("hour").alias("window_start"), F.timestamp_seconds(F.unix_seconds("hour") + HOUR).alias("window_end"),
        "item", "units", F.sum("units").over(before).alias("prior_units"),
        (F.unix_seconds("hour") - F.min(F.unix_seconds("hour")).over(clock)).alias("age"))
    return judged.where((F.col("age") >= hours * HOUR) & (F.col("prior_units") > 0)
                        & (F.col("units") * hours > factor * F.col("prior_units"))).drop("age")


def item_demand_alerts(spark: SparkSession, data_dir: str, factor: float = 3,
                       purchases: DataFrame | None = None, trigger: dict | None = None,
                       output: str | None = None) -> DataFrame:
    """Alert on products that sell far above their usual rate.

    ``purchases`` is a live stream (default: the stored purchases, as a stream). Spellings
    that differ in case or outer spaces are one item, and a re-delivered purchase counts
    once, however late. Copies have equal times, so each batch only reads the stored
    purchases of the days that it touches again, replaces those days' hourly totals and
    publishes new alerts.
    """
    paths = job_paths(spark, "item_demand_alerts", output)
    totals = VersionedResult(spark, paths.side("hourly"))
    alerts = VersionedResult(spark, paths.result)
    kept = paths.side("purchases")

    def update(batch: DataFrame, batch_id: int) -> None:
        day = F.date_format("hour", "yyyyMMdd")
        sold = batch.where(F.col("time").isNotNull() & F.col("item").isNotNull()).select(
            "id", floor_time("time", HOUR).alias("hour"), F.lower(F.trim("item")).alias("item"),
            F.coalesce("quantity", F.lit(0)).alias("quantity"), day.alias("day")).dropDuplicates(["id"])
        sold.write.mode("overwrite").partitionBy("day").parquet(f"{kept}/micro_batch={batch_id}")
        stored = spark.read.schema("id STRING, hour TIMESTAMP, item STRING, quantity INT, micro_batch INT, "
                                   "day STRING").option("basePath", kept).parquet(f"{kept}/micro_batch=*")
        touched = [row.day for row in stored.where(F.col("micro_batch") == batch_id).select("day")
                   .distinct().collect()]  # days, not purchases
        again = stored.where(F.col("day").isin(touched) & (F.col("micro_batch") <= batch_id))
        hourly = again.dropDuplicates(["id"]).groupBy("item", "hour").agg(F.sum("quantity").alias("units"))
        if totals.exists():
            hourly = hourly.unionByName(totals.read().where(~day.isin(touched)))
        totals.publish(hourly, batch_id)
        alerts.publish(demand_alerts(totals.read(), factor), batch_id)

    stream = _purchases(spark, data_dir) if purchases is None else purchases
    write_each_batch(stream, paths.checkpoint, update, trigger=trigger)
    return alerts.read()


FORECAST_START = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def item_purchase_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime = FORECAST_START,
                           days: int = 7, weight: float = 50) -> DataFrame:
    """Expected purchases per product and hour of the ``days`` from ``as_of`` (a whole hour), to
    plan packing staff.

    A product's mean rate is scaled by how busy that hour of the day is for all products, and
    then by how much busier it is for this product. Both factors are drawn towards 1 as if
    ``weight`` more purchases had come just as expected, so rare products follow the common
    rhythm. Only purchases made and received before ``as_of`` count, each once; spellings that
    differ in case or outer spaces are one product.
    """
    now = int(as_of.timestamp())
    if now % HOUR:
        raise ValueError("as_of must be a whole hour")
    start = now // HOUR  # hours since 1970
    limit = F.timestamp_seconds(F.lit(now))
    past = (read_table(spark, table_path(data_dir, "purchases"))
            .where((F.col("time") < limit) & (F.col("received") < limit) & F.col("item").isNotNull())
            .select("id", F.lower(F.trim("item")).alias("item"),
                    F.floor(F.unix_seconds("time") / HOUR).alias("hour")).dropDuplicates(["id"]))
    counts = past.groupBy("item", F.pmod("hour", F.lit(24)).alias("clock")).agg(
        F.count(F.lit(1)).alias("sold"), F.min("hour").alias("first"))
    by_clock = {row.clock: row for row in counts.groupBy("clock").agg(
        F.sum("sold").alias("sold"), F.min("first").alias("first")).collect()}  # 24 rows at most
    first = min((row["first"] for row in by_clock.values()), default=start - 1)
    rate = sum(row.sold for row in by_clock.values()) / (start - first)
    # How often each hour of the day has passed since the first purchase, and how busy it was.
    passed = [(start - 1 - clock) // 24 - (first - 1 - clock) // 24 for clock in range(24)]
    busy = [((by_clock[clock].sold if clock in by_clock else 0) + weight) / (rate * passed[clock] + weight)
            for clock in range(24)]
    own = counts.groupBy("item").agg(
        (F.sum("sold") / (start - first)).alias("rate"),
        F.map_from_entries(F.collect_list(F.struct("clock", "sold"))).alias("sold"))
    hours = own.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + days * 24 - 1))))
    clock = F.pmod("hour", F.lit(24))
    usual = F.col("rate") * F.array(*map(F.lit, busy))[clock]
    sold = F.coalesce(F.try_element_at("sold", clock.cast("bigint")), F.lit(0))
    return hours.select("item", F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"),
                        (usual * (sold + weight) / (usual * F.array(*map(F.lit, passed))[clock] + weight))
                        .alias("forecast"))
