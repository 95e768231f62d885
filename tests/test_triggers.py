"""The runner's triggers: once, fixed interval and continuous.

Continuous tasks hold a core each for as long as the query runs, so the rate source
here has a single partition and leaves cores for the rest of the session.
"""

import time

from pyspark.sql import functions as F

from flowlane.plans.lines import short_lines
from flowlane.streaming.runner import run_stream

SCHEMA = "received timestamp, value string"


def source(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(t, "ab"), (t, "toolong"), (t, "")], SCHEMA).write.parquet(
        str(tmp_path / "in"))
    return spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))


def test_once_trigger_processes_what_is_there(spark, tmp_path):
    writer = short_lines(source(spark, tmp_path)).writeStream.format("parquet") \
        .option("path", str(tmp_path / "out"))
    run_stream(writer, str(tmp_path / "cp"), {"once": True})
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_fixed_interval_trigger_keeps_running_until_stopped(spark, tmp_path):
    writer = short_lines(source(spark, tmp_path)).writeStream.format("parquet") \
        .option("path", str(tmp_path / "out"))
    query = run_stream(writer, str(tmp_path / "cp"), {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_continuous_trigger_runs_map_only_queries(spark, tmp_path):
    rate = (spark.readStream.format("rate").option("rowsPerSecond", "20")
            .option("numPartitions", "1").load())
    short = rate.select(F.col("timestamp").alias("received"),
                        F.col("value").cast("string").alias("value"))
    writer = short_lines(short).writeStream.format("memory").queryName("continuous_lines")
    query = run_stream(writer, str(tmp_path / "cp"), {"continuous": "1 second"})
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("continuous_lines").count() == 0:
            time.sleep(1)
    finally:
        query.stop()
    assert spark.table("continuous_lines").count() > 0
