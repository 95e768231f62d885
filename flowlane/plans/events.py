"""User-event jobs: sessions, what led to a purchase, revenue by region and unusual purchases.

Events are ``event_id, ts, user_id, event_type, value``. They may arrive in any order, and
repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time, utc_day
from flowlane.operators.joins import first_after, last_before
from flowlane.operators.windows import merge_sessions, session_parts
from flowlane.plans.common import DAY, HOUR, MINUTE, job_paths
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming.sinks import (
    VersionedResult,
    append_to_table,
    recompute_changed_keys,
    write_each_batch,
)

# Sessions with gaps of at most 30 minutes (DuckDB, over table events).
SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, event_type, value,
                  coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, min(ts) AT TIME ZONE 'UTC' AS session_start, max(ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM s GROUP BY user_id, session
"""

# Each purchase with the user's last click in the 24 hours before it (DuckDB, over events).
LAST_CLICK_SQL = """
WITH p AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase')
SELECT p.event_id, p.user_id, p.ts AT TIME ZONE 'UTC' AS ts, p.value,
       arg_max(c.event_id, (c.ts, c.event_id)) AS click_id, max(c.ts) AT TIME ZONE 'UTC' AS click_ts
FROM p LEFT JOIN (SELECT * FROM events WHERE event_type = 'click') c
  ON c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts
GROUP BY p.n, p.event_id, p.user_id, p.ts, p.value
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "events"), schema=schemas.EVENTS)


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                  events: DataFrame | None = None, trigger: dict | None = None,
                  output: str | None = None) -> DataFrame:
    """Each user's sessions: events of which none comes later than ``gap_minutes`` after the
    one before it, with the purchases among them.

    ``events`` is a live stream (default: the stored events, as a stream). Each batch stores
    partial sessions; reading joins those that belong together, so an event that arrives
    late extends a session or makes one of two. Events without a user or time are left out.
    """
    paths = job_paths(spark, "user_sessions", output)
    gap = gap_minutes * MINUTE
    bought = F.col("event_type") == "purchase"
    totals = {"events": F.count(F.lit(1)), "purchases": F.count(F.when(bought, 1)),
              "purchase_value": F.sum(F.when(bought, F.col("value")))}

    def store(batch: DataFrame, batch_id: int) -> None:
        (session_parts(batch, "user_id", "ts", gap, totals)
         .write.mode("overwrite").parquet(f"{paths.result}/micro_batch={batch_id}"))

    stream = _events(spark, data_dir) if events is None else events
    write_each_batch(stream, paths.checkpoint, store, trigger=trigger)
    return merge_sessions(spark.read.parquet(paths.result), "user_id", gap, list(totals))


def purchase_last_click(spark: SparkSession, data_dir: str, hours: int = 24,
                        events: DataFrame | None = None, trigger: dict | None = None,
                        output: str | None = None) -> DataFrame:
    """Each purchase with the same user's last click in the ``hours`` before it, if any.

    Purchases and clicks are two streams, kept in a table each. They are matched when the
    result is read, so a click that arrives after its purchase is credited too. ``events`` is
    a live stream (default: the stored events, as a stream).
    """
    paths = job_paths(spark, "purchase_last_click", output)
    stream = _events(spark, data_dir) if events is None else events
    kept = {"purchase": ["event_id", "user_id", "ts", "value"], "click": ["event_id", "user_id", "ts"]}
    for kind, columns in kept.items():
        append_to_table(stream.where(F.col("event_type") == kind).select(*columns), paths.side(kind),
                        f"{paths.checkpoint}-{kind}", trigger=trigger)
    clicks = spark.read.parquet(paths.side("click")).select(
        "user_id", F.col("ts").alias("click_ts"), F.col("event_id").alias("click_id"))
    return last_before(spark.read.parquet(paths.side("purchase")), clicks, "user_id", "ts", "click_ts",
                       ["click_id"], hours * DAY // 24).select(
        "event_id", "user_id", "ts", "value", "click_id", "click_ts")


# Users who viewed, then clicked, then purchased within 24 hours, per day (DuckDB, over events).
FUNNEL_SQL = """
WITH v AS (SELECT DISTINCT user_id, ts FROM events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT v.user_id, v.ts, c.ts AS click_ts FROM v JOIN events c ON c.event_type = 'click'
      AND c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR),
b AS (SELECT DISTINCT c.user_id, c.ts FROM c JOIN events p ON p.event_type = 'purchase'
      AND p.user_id = c.user_id AND p.ts > c.click_ts AND p.ts <= c.ts + INTERVAL 24 HOUR)
SELECT CAST(v.ts AS DATE) AS day, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT d.user_id) AS clickers, count(DISTINCT b.user_id) AS buyers
FROM v LEFT JOIN (SELECT DISTINCT user_id, ts FROM c) d USING (user_id, ts) LEFT JOIN b USING (user_id, ts)
GROUP BY ALL
"""


def purchase_funnel(spark: SparkSession, data_dir: str, hours: int = 24,
                    events: DataFrame | None = None, trigger: dict | None = None,
                    output: str | None = None) -> DataFrame:
    """Per UTC day, how many users viewed something, went on to click and then to purchase, all
    within ``hours`` of the view.

    A user counts for the day of the view. ``events`` is a live stream (default: the stored
    events, as a stream); views, clicks and purchases are kept and matched when the result is
    read, so the order in which they arrive does not matter.
    """
    paths = job_paths(spark, "purchase_funnel", output)
    stream = _events(spark, data_dir) if events is None else events
    steps = stream.where(F.col("event_type").isin("view", "click", "purchase")
                         & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    append_to_table(steps.select("event_type", "user_id", "ts"), paths.result, paths.checkpoint,
                    partition_by=["event_type"], trigger=trigger)
    kept = spark.read.schema("user_id BIGINT, ts TIMESTAMP, event_type STRING").parquet(paths.result)

    def times(kind: str, name: str) -> DataFrame:
        return kept.where(F.col("event_type") == kind).select("user_id", F.col("ts").alias(name)).distinct()

    within = hours * HOUR
    # The first click after a view has the earliest purchase after any of its clicks.
    clicks = first_after(times("click", "click_ts"), times("purchase", "purchase_ts"), "user_id", "click_ts",
                         "purchase_ts", [], within)
    views = first_after(times("view", "ts"), clicks, "user_id", "ts", "click_ts", ["purchase_ts"], within)
    bought = F.unix_micros("purchase_ts") - F.unix_micros("ts") <= within * 1_000_000
    users = views.groupBy(utc_day("ts").alias("day"), "user_id").agg(
        F.count("click_ts").alias("clicks"), F.count_if(bought).alias("purchases"))
    return users.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("clicks") > 0).alias("clickers"),
        F.count_if(F.col("purchases") > 0).alias("buyers"))


# Purchases, buyers and revenue per day and region of the customer (DuckDB).
REGION_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, ts, value FROM events
           WHERE event_type = 'purchase' AND ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, r_name AS region, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, sum(value) AS revenue
FROM p LEFT JOIN customer ON c_custkey = user_id LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
"""


def region_daily_revenue(spark: SparkSession, data_dir: str, events: DataFrame | None = None,
                         trigger: dict | None = None, output: str | None = None) -> DataFrame:
    """Purchases, buyers and revenue per UTC day and sales region.

    The region is that of the buyer's nation, NULL for buyers who are unknown or have none. A
    purchase delivered again counts once. ``events`` is a live stream (default: the stored
    events, as a stream). Purchases are added up per user and day before they meet the
    customers, so no region or very active user gathers in one task.
    """
    paths = job_paths(spark, "region_daily_revenue", output)
    stream = _events(spark, data_dir) if events is None else events
    bought = stream.where((F.col("event_type") == "purchase") & F.col("ts").isNotNull())
    append_to_table(bought.select("event_id", "user_id", "ts", "value"), paths.result, paths.checkpoint,
                    trigger=trigger)
    kept = spark.read.schema("event_id BIGINT, user_id BIGINT, ts TIMESTAMP, value DOUBLE").parquet(paths.result)
    daily = kept.distinct().groupBy(utc_day("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue"))
    customers, nations, regions = (read_table(spark, table_path(data_dir, name))
                                   for name in ("customer", "nation", "region"))
    placed = (daily.join(customers.select(F.col("c_custkey").alias("user_id"), "c_nationkey"), "user_id", "left")
              .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
              .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    return placed.groupBy("day", F.col("r_name").alias("region")).agg(
        F.sum("purchases").alias("purchases"), F.count("user_id").alias("buyers"),
        F.sum("revenue").alias("revenue"))


# Purchases over the mean and three standard deviations of the user's earlier ones (DuckDB, over events).
UNUSUAL_PURCHASES_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, ts, value FROM events WHERE event_type = 'purchase'
           AND user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
w AS (SELECT *, count(*) OVER earlier AS prior_purchases, avg(value) OVER earlier AS prior_mean,
             stddev_samp(value) OVER earlier AS deviation
      FROM p WINDOW earlier AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING
                                AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT event_id, user_id, ts AT TIME ZONE 'UTC' AS ts, value, prior_purchases, prior_mean,
       prior_mean + 3 * deviation AS value_limit
FROM w WHERE prior_purchases >= 5 AND value > prior_mean + 3 * deviation + 0.001
"""


def spending_alerts(purchases: DataFrame, min_prior: int = 5, factor: float = 3) -> DataFrame:
    """Purchases worth more than the mean and ``factor`` standard deviations of at least
    ``min_prior`` (2 or more) earlier ones of the same user.

    Earlier purchases are counted from totals of earlier hours and the rows of the same hour,
    so a very active user is spread over many tasks. Values are taken relative to the user's
    mean, which keeps their sums of squares exact enough.
    """
    rows = purchases.distinct().withColumn("hour", floor_time("ts", HOUR))
    hourly = rows.groupBy("user_id", "hour").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    user = Window.partitionBy("user_id")
    mean = F.sum(F.col("n") * F.col("mean")).over(user) / F.sum("n").over(user)
    centred = hourly.withColumn("centre", F.when(F.abs(mean) < float("inf"), mean).otherwise(0.0)).withColumn(
        "off", F.col("mean") - F.col("centre"))
    sums = {"count": F.col("n"), "total": F.col("n") * F.col("off"),
            "squares": F.col("n") * (F.col("variance") + F.col("off") * F.col("off"))}
    hours_before = user.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = centred.select("user_id", "hour", "centre", *[
        F.coalesce(F.sum(part).over(hours_before), F.lit(0)).alias(f"hours_{name}") for name, part in sums.items()])
    before = Window.partitionBy("user_id", "hour").orderBy(F.unix_micros("ts")).rangeBetween(
        Window.unboundedPreceding, -1)
    off = F.col("value") - F.col("centre")
    parts = {"count": F.lit(1), "total": off, "squares": off * off}
    known = rows.join(carried, ["user_id", "hour"]).select("*", *[
        (F.col(f"hours_{name}") + F.coalesce(F.sum(part).over(before), F.lit(0))).alias(name)
        for name, part in parts.items()]).where(F.col("count") >= min_prior)
    shift = F.try_divide("total", "count")
    variance = F.try_divide(F.col("squares") - F.col("total") * shift, F.col("count") - 1)
    judged = known.withColumn("prior_mean", F.col("centre") + shift).withColumn(
        "value_limit", F.col("prior_mean") + factor * F.sqrt(F.greatest(variance, F.lit(0.0))))
    # A thousandth more, so that rounding raises no alert.
    return judged.where(F.col("value") > F.col("value_limit") + 0.001).select(
        "event_id", "user_id", "ts", "value", F.col("count").alias("prior_purchases"), "prior_mean", "value_limit")


def unusual_purchases(spark: SparkSession, data_dir: str, min_prior: int = 5, factor: float = 3,
                      events: DataFrame | None = None, trigger: dict | None = None,
                      output: str | None = None) -> DataFrame:
    """Alert on purchases far above what the same user spent before (see ``spending_alerts``).

    ``events`` is a live stream (default: the stored events, as a stream). Each batch judges
    the users that it brings purchases of again, so late purchases count in their place, and
    publishes the alerts as the next version of the result.
    """
    paths = job_paths(spark, "unusual_purchases", output)
    stream = _events(spark, data_dir) if events is None else events
    columns = ["event_id", "user_id", "ts", "value"]
    bought = stream.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
                          & F.col("ts").isNotNull() & F.col("value").isNotNull()).select(*columns)
    recompute_changed_keys(bought, paths.side("purchases"), paths.result, paths.checkpoint, "user_id",
                           lambda rows: spending_alerts(rows, min_prior, factor), trigger)
    return VersionedResult(spark, paths.result).read()
