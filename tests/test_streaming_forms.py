"""The streaming forms of the arrival-batch jobs emit, batch by batch, what the
table replays compute from the arrival-batch column."""

import datetime as dt

import pytest

from flowlane.streaming.runner import STRICT_WATERMARKS
from flowlane.plans import purchases

SCHEMA = "id string, time timestamp, item string, quantity int, received timestamp"
DAY0 = dt.datetime(2026, 3, 2)


def h(hours, minutes=0):
    return DAY0 + dt.timedelta(hours=hours, minutes=minutes)


# One micro-batch per arrival hour. The third brings a row for a day that has
# already closed, the fourth a re-delivered copy, the fifth a row without a time.
BATCHES = [
    [("a", h(1), "Lamp", 2, h(1, 5)), ("b", h(2), "Tea", None, h(1, 30))],
    [("c", h(24, 30), "Lamp", 3, h(24, 40)), ("d", h(23, 55), "Tea", 1, h(24, 50))],
    [("e", h(3), "Lamp", 7, h(25, 10))],
    [("f", h(49), "Fan", 1, h(49, 5)), ("f", h(49), "Fan", 1, h(49, 5))],
    [("g", None, "Fan", 1, h(50, 1))],
    [("h", h(73), "Lamp", 1, h(73, 1))],
]


def run_batches(spark, tmp_path, build, mode, handler=None):
    source, out, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    emitted = []
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(SCHEMA).parquet(str(source))
        writer = build(stream).writeStream.outputMode(mode)
        if handler:
            writer = writer.foreachBatch(handler)
        else:
            writer = writer.format("parquet").option("path", out)
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
            .start().awaitTermination()
    return out, emitted


@pytest.fixture
def strict_watermarks(spark):
    for key, value in STRICT_WATERMARKS.items():
        spark.conf.set(key, value)
    yield
    for key in STRICT_WATERMARKS:
        spark.conf.unset(key)


def test_watermarked_daily_totals_stream_equals_replay(spark, tmp_path, tables,
                                                       strict_watermarks):
    out, _ = run_batches(spark, tmp_path, purchases.watermarked_daily_totals, "append")
    streamed = {tuple(r) for r in spark.read.parquet(out).collect()}
    data = tables("purchases", [r for rows in BATCHES for r in rows], SCHEMA)
    replayed = {tuple(r) for r in purchases.item_daily_totals_watermarked(spark, data)
                .select("window_start", "window_end", "item", "total_qty").collect()}
    assert streamed == replayed
    assert (DAY0, DAY0 + dt.timedelta(days=1), "Lamp", 2) in streamed


def test_update_mode_changes_equal_replay(spark, tmp_path, tables):
    changes = []

    def keep(batch, batch_id):
        changes.extend((batch_id, r.item, r.rows, r.total_qty) for r in batch.collect())

    run_batches(spark, tmp_path, purchases.running_item_totals, "update", keep)
    data = tables("purchases", [r for rows in BATCHES for r in rows], SCHEMA)
    replay = purchases.item_totals_update_changes(spark, data).collect()
    hours = sorted({r.batch_start for r in replay})
    replayed = {(hours.index(r.batch_start), r.item, r.rows, r.total_qty) for r in replay}
    assert set(changes) == replayed
