"""Streaming results do not depend on how the input is split into batches."""

import datetime as dt

from pyspark.sql import functions as F

SCHEMA = "received timestamp, value string"


def write_in_parts(spark, folder, rows, parts):
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMA).coalesce(1) \
            .write.mode("append").parquet(str(folder))


def lines():
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    # Several lines per second, so seconds straddle the file boundaries.
    return [(t0 + dt.timedelta(milliseconds=300 * i), f"w{i % 5} the  {'x' * (i % 3)}")
            for i in range(40)]


def test_session_bound_on_files_per_trigger(spark, tmp_path):
    from flowlane.sources.tables import FILES_PER_TRIGGER_CONF, stream_table
    from flowlane.streaming.sinks import append_to_table

    write_in_parts(spark, tmp_path / "in", lines(), 4)
    spark.conf.set(FILES_PER_TRIGGER_CONF, "1")
    try:
        stream = stream_table(spark, str(tmp_path / "in"))
    finally:
        spark.conf.unset(FILES_PER_TRIGGER_CONF)
    q = append_to_table(stream, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [10] * 4
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40


def test_processing_time_clock_counts_every_character(spark, tables):
    from flowlane.plans.lines import processing_time_char_counts

    data = tables("typed_lines", lines(), SCHEMA)
    got = processing_time_char_counts(spark, data, clock=F.current_timestamp()).collect()
    assert sum(r.charCount for r in got) == sum(len(v) for _, v in lines())
    assert all(r.window_end.timestamp() - r.window_start.timestamp() == 10 for r in got)


def test_backfill_batches_hold_one_arrival_day_each(spark, tmp_path):
    from flowlane.functions.time import floor_time
    from flowlane.sources.tables import stage_by_time
    from flowlane.streaming.sinks import write_each_batch

    schema = "id string, time timestamp, item string, quantity int, received timestamp"
    t0 = dt.datetime(2026, 3, 2, 23, 59)
    rows = [(f"p{i}", t0, "Lamp", 1, t0 + dt.timedelta(hours=7 * i)) for i in range(12)]
    table = spark.createDataFrame(rows, schema)
    stage_by_time(table, str(tmp_path / "staged"), "received", 86400)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .parquet(str(tmp_path / "staged")))
    days_per_batch = []

    def inspect(batch, batch_id):
        days = batch.select(floor_time("received", 86400).alias("d")).distinct().count()
        days_per_batch.append((days, batch.count()))

    write_each_batch(stream, str(tmp_path / "cp"), inspect)
    assert all(days == 1 for days, _ in days_per_batch)
    assert sum(n for _, n in days_per_batch) == 12
