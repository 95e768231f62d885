"""Watch over the input feeds: how much arrives, and how long a feed is silent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time, utc_day
from flowlane.operators.windows import with_neighbour
from flowlane.plans.common import DAY, HOUR
from flowlane.sources.tables import read_table, table_path

# Arrival time of each feed that is a table of its own.
ARRIVAL_TIMES = {"purchases": "received", "cars": "received", "typed_lines": "received",
                 "people_lines": "received", "color_lines": "received", "stock_lines": "modified"}

_ARRIVALS_SQL = " UNION ALL ".join(
    [f"SELECT '{feed}' AS feed, {time} AS arrived FROM {feed}" for feed, time in ARRIVAL_TIMES.items()]
    + ["SELECT 'messages/' || topic, timestamp FROM messages"])

# Arrivals and longest silence in seconds per feed and day (DuckDB, over the feeds' tables).
FEED_SILENCE_SQL = f"""
WITH a AS ({_ARRIVALS_SQL}),
days AS (SELECT unnest(range(min(arrived)::DATE::TIMESTAMP, max(arrived)::DATE::TIMESTAMP + INTERVAL 1 DAY,
                             INTERVAL 1 DAY)) AS day FROM a),
grid AS (SELECT feed, day FROM (SELECT DISTINCT feed FROM a) CROSS JOIN days),
marks AS (SELECT feed, arrived::TIMESTAMP AS arrived, arrived::DATE::TIMESTAMP AS day, 1 AS n FROM a
          UNION ALL SELECT feed, day, day, 0 FROM grid
          UNION ALL SELECT feed, day + INTERVAL 1 DAY, day, 0 FROM grid),
gaps AS (SELECT *, epoch_us(arrived) - lag(epoch_us(arrived)) OVER (PARTITION BY feed, day ORDER BY arrived) AS gap FROM marks)
SELECT feed, day::DATE AS day, CAST(sum(n) AS BIGINT) AS rows, max(gap) / 1e6 AS longest_silence
FROM gaps GROUP BY feed, day
"""


def daily_silence(arrivals: DataFrame, feeds: list[str]) -> DataFrame:
    """Rows and longest stretch without an arrival, in seconds, per ``feed`` and UTC day, from
    arrivals (``feed``, ``at``).

    Covers all days from the first to the last arrival of any feed. ``feeds`` are listed even
    if nothing of theirs ever arrived.
    """
    times = arrivals.groupBy("feed", "at").agg(F.count(F.lit(1)).alias("rows"))
    since = with_neighbour(times, ["feed"], "at", F.col("at"), "before", HOUR)
    midnight = floor_time("at", DAY)
    silence = F.unix_micros("at") - F.unix_micros(F.greatest("before", midnight))  # greatest skips NULL
    until_midnight = DAY * 1_000_000 - F.max(F.unix_micros("at") - F.unix_micros(midnight))
    daily = since.groupBy("feed", utc_day("at").alias("day")).agg(
        F.sum("rows").alias("rows"), F.greatest(F.max(silence), until_midnight).alias("longest"))
    # One row of all days and feeds, of which there are few.
    span = daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days"),
                     F.array_union(F.array(*map(F.lit, feeds)), F.collect_set("feed")).alias("feeds"))
    grid = span.select(F.explode("feeds").alias("feed"), "days").select("feed", F.explode("days").alias("day"))
    return grid.join(daily, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.coalesce("longest", F.lit(DAY * 1_000_000)) / 1e6).alias("longest_silence"))


def feed_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day, how many rows arrived and the longest time in which none did, so
    that a dead source is noticed. Each topic of the messages is a feed of its own."""
    tables = [read_table(spark, table_path(data_dir, feed)).select(F.lit(feed).alias("feed"), F.col(time).alias("at"))
              for feed, time in ARRIVAL_TIMES.items()]
    messages = read_table(spark, table_path(data_dir, "messages")).select(
        F.concat(F.lit("messages/"), "topic").alias("feed"), F.col("timestamp").alias("at"))
    return daily_silence(reduce(DataFrame.unionByName, tables, messages), list(ARRIVAL_TIMES))
