import datetime as dt

from pyspark.sql import functions as F

from flowlane.operators.windows import leaderboard_order, top_per_window, window_sums
from flowlane.plans import purchases

SCHEMA = "id string, time timestamp, item string, quantity int, received timestamp"


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_event_on_the_hour_falls_in_24_windows(spark, tables):
    data = tables("purchases", [("p1", at(5, 10), "Lamp", 2, at(5, 10))], SCHEMA)
    rows = purchases.purchases_sliding_totals(spark, data).collect()
    starts = sorted(r.window_start for r in rows)
    assert len(rows) == 24 and all(r.totalQuantity == 2 for r in rows)
    assert starts[0] == at(4, 11) and starts[-1] == at(5, 10)
    assert all(r.window_end != at(5, 10) for r in rows)


def test_sliding_windows_from_slides_equal_per_row_windows(spark):
    rows = [(at(d, h, m), item, q) for d in (2, 3) for h in (0, 7, 23) for m in (0, 59)
            for item, q in (("a", 1), ("b", None), (None, 4))] + [(None, "a", 9)]
    df = spark.createDataFrame(rows, "time timestamp, item string, quantity int")
    fast = window_sums(df, "time", "quantity", "t", 86400, 3600, keys=["item"])
    w = F.window("time", "86400 seconds", "3600 seconds")
    direct = (df.groupBy(w.alias("w"), "item").agg(F.sum("quantity").alias("t"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "item", "t"))
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, direct.collect()),
                                                                 key=str)


def test_leaderboard_sorts_null_totals_last_and_top_item_keeps_ties(spark, tables):
    rows = [("1", at(3, 1), "Lamp", 5, at(3, 1)), ("2", at(3, 2), "Tea", 5, at(3, 2)),
            ("3", at(3, 3), "Drone", None, at(3, 3)), ("4", at(3, 4), "Fan", 1, at(3, 4)),
            ("5", at(4, 1), "Lamp", 1, at(4, 1)), ("6", at(4, 2), "Lamp", 1, at(4, 2))]
    data = tables("purchases", rows, SCHEMA)
    board = purchases.daily_item_leaderboard(spark, data).collect()
    assert [(r.item, r.total_qty) for r in board] == [
        ("Lamp", 5), ("Tea", 5), ("Fan", 1), ("Drone", None), ("Lamp", 2)] or \
        [(r.item, r.total_qty) for r in board] == [
        ("Tea", 5), ("Lamp", 5), ("Fan", 1), ("Drone", None), ("Lamp", 2)]
    top = purchases.daily_top_item(spark, data).collect()
    assert sorted((r.window_start.day, r.item) for r in top) == [
        (3, "Lamp"), (3, "Tea"), (4, "Lamp")]


def test_top_three_rank_counts_strictly_larger_totals(spark):
    df = spark.createDataFrame(
        [(at(2), "a", 9), (at(2), "b", 9), (at(2), "c", 7), (at(2), "d", 5), (at(2), "e", None)],
        "window_start timestamp, item string, total_qty bigint")
    got = top_per_window(df, "total_qty", 3, "rank").orderBy("item").collect()
    assert [(r.item, r.rank) for r in got] == [("a", 1), ("b", 1), ("c", 3)]


def test_leaderboard_order_is_window_then_total_desc():
    order = [str(c) for c in leaderboard_order("total_qty")]
    assert "window_start" in order[0] and "DESC NULLS LAST" in order[1]
