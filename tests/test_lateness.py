import datetime as dt

from flowlane.operators.records import parse_epoch_events
from flowlane.streaming.runner import STRICT_WATERMARKS
from flowlane.plans import colors, purchases

EPOCH = dt.datetime(1970, 1, 1)


def seconds(s):
    return EPOCH + dt.timedelta(seconds=s)


# Events made up for these tests, as (event second, color), one list per 2-second arrival
# batch. With a delay of 2 s the watermark stands at 101 for the second batch and the third,
# at 108 for the next two and at 118 for the last. Late are the windows that end by then:
# teal at 105 and ivory at 111. Windows that end by 118 are emitted.
TRACE = [
    [(101, "teal"), (103, "amber")], [(102, "amber")], [(110, "ivory")],
    [(105, "teal"), (109, "teal")], [(120, "amber")], [(111, "ivory"), (119, "ivory")],
]
EXPECTED = {(100, " teal", 1), (102, " amber", 2), (108, " teal", 1), (110, " ivory", 1)}


def trace_lines():
    return [(seconds(1000 + 2 * step), f"{t * 1000}, {color}")
            for step, events in enumerate(TRACE) for t, color in events]


def as_set(rows):
    return {(int((r.window_start - EPOCH).total_seconds()), r.color, r["count"]) for r in rows}


def test_watermark_trace_replay(spark, tables):
    data = tables("color_lines", trace_lines(), "received timestamp, value string")
    assert as_set(colors.color_watermark_counts(spark, data).collect()) == EXPECTED


def test_watermark_trace_through_a_real_stream(spark, tmp_path):
    # One file per arrival batch, each run to completion before the next arrives.
    source, out, checkpoint = tmp_path / "in", tmp_path / "out", tmp_path / "cp"
    for key, value in STRICT_WATERMARKS.items():
        spark.conf.set(key, value)
    try:
        for step, events in enumerate(TRACE):
            rows = [(seconds(1000 + 2 * step), f"{t * 1000}, {c}") for t, c in events]
            spark.createDataFrame(rows, "received timestamp, value string").coalesce(1) \
                .write.mode("append").parquet(str(source))
            stream = parse_epoch_events(
                spark.readStream.schema("received timestamp, value string").parquet(str(source)))
            q = (colors.watermarked_color_counts(stream).writeStream.outputMode("append")
                 .format("parquet").option("path", str(out))
                 .option("checkpointLocation", str(checkpoint))
                 .trigger(availableNow=True).start())
            q.awaitTermination()
    finally:
        for key in STRICT_WATERMARKS:
            spark.conf.unset(key)
    assert as_set(spark.read.parquet(str(out)).collect()) == EXPECTED


def test_late_audit_marks_only_the_row_behind_the_watermark(spark, tables):
    base = dt.datetime(2026, 3, 2)
    # Ten minutes of delay: 55 puts the watermark at 45, which only 40 misses.
    minutes = [30, 24, 55, 47, 40, 61]
    rows = [(f"p{i}", base + dt.timedelta(minutes=m), "Lamp", 1,
             base + dt.timedelta(hours=i)) for i, m in enumerate(minutes)]
    data = tables("purchases", rows,
                  "id string, time timestamp, item string, quantity int, received timestamp")
    audit = {r.id: r for r in purchases.purchase_late_audit(spark, data).collect()}
    assert [i for i in range(6) if audit[f"p{i}"].late] == [4]
    assert audit["p4"].watermark == audit["p5"].watermark == base + dt.timedelta(minutes=45)
    assert audit["p0"].max_time_before is None and audit["p0"].watermark is None


def test_quarantine_and_kept_rows_cover_every_row_of_closed_days(spark, tables):
    day = dt.datetime(2026, 3, 2)
    rows = [("a", day + dt.timedelta(hours=1), "Lamp", 2, day + dt.timedelta(hours=1)),
            ("b", day + dt.timedelta(days=1, hours=2), "Lamp", 3,
             day + dt.timedelta(days=1, hours=2)),
            ("c", day + dt.timedelta(hours=5), "Tea", 4, day + dt.timedelta(days=1, hours=3)),
            ("d", None, "Tea", 1, day + dt.timedelta(days=1, hours=4)),
            ("e", day + dt.timedelta(days=3), "Fan", 1, day + dt.timedelta(days=3))]
    data = tables("purchases", rows,
                  "id string, time timestamp, item string, quantity int, received timestamp")
    totals = purchases.item_daily_totals_watermarked(spark, data).collect()
    quarantined = purchases.late_purchase_quarantine(spark, data).collect()
    assert {(r.window_start, r.item, r.total_qty) for r in totals} == {
        (day, "Lamp", 2), (day + dt.timedelta(days=1), "Lamp", 3)}
    assert {(r.id, r.reason) for r in quarantined} == {("c", "late"), ("d", "no_time")}


def test_batch_watermarks_span_blocks(spark):
    # More batches than one block holds, so the running maximum crosses blocks.
    from flowlane.operators import lateness

    times = [seconds(100000 if i == 5000 else i) for i in range(9000)]
    df = spark.createDataFrame([(seconds(10 * i), t) for i, t in enumerate(times)],
                               "batch_start timestamp, time timestamp")
    marks = lateness.batch_watermarks(df, "batch_start", 10, "time", 0, lag=2).orderBy(
        "batch_start").collect()
    through = []
    for t in times:
        through.append(t if not through else max(through[-1], t))
    assert [r.max_time_through for r in marks] == through
    assert [r.max_time_before for r in marks] == [None, None] + through[:-2]
