import datetime as dt

from flowlane.operators.joins import interval_left_join
from flowlane.plans.cars import listing_message_match_job

CARS = "Name string, received timestamp, Horsepower bigint"
MESSAGES = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")
T0 = dt.datetime(2026, 3, 2, 12)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_listing_message_outer_join(spark, tmp_path):
    cars = [("vélora", at(0), 120), ("vélora", at(0), 120), ("solo", at(10), None),
            ("late", at(0), 1),
            # Made-up rows far ahead, so the watermark passes every other row.
            ("zz end", at(100000), 1)]
    msgs = [("vélora".encode(), b"{}", "cars", 0, 1, at(59), 0),
            ("vélora".encode(), b"{}", "cars", 0, 2, at(61), 0),
            ("late".encode(), b"{}", "lines", 1, 3, at(1), 0),
            (None, b"{}", "cars", 1, 4, at(0), 0),
            ("zz end msg".encode(), b"{}", "cars", 2, 5, at(100000), 0)]
    spark.createDataFrame(cars, CARS).write.parquet(str(tmp_path / "cars"))
    spark.createDataFrame(msgs, MESSAGES).write.parquet(str(tmp_path / "msgs"))
    listing_message_match_job(
        spark.readStream.schema(CARS).parquet(str(tmp_path / "cars")),
        spark.readStream.schema(MESSAGES).parquet(str(tmp_path / "msgs")),
        str(tmp_path / "out"), str(tmp_path / "cp"))
    got = sorted((r.Name, r.msg_offset) for r in spark.read.parquet(str(tmp_path / "out"))
                 .collect() if r.Name != "zz end")
    assert got == sorted([("vélora", 1), ("vélora", 1), ("solo", None), ("late", None)],
                         key=str)


def test_rows_meet_only_rows_of_about_the_same_time(spark):
    left = [("a", T0 + dt.timedelta(seconds=i * 1800, microseconds=i), i) for i in range(-50, 50)] + [("b", T0, 99)]
    right = [("a", T0 + dt.timedelta(seconds=i * 600, microseconds=3), i) for i in range(-150, 150)]
    hour = dt.timedelta(hours=1)
    expected = [(i, j) for k, t, i in left for n, u, j in right if k == n and abs(t - u) <= hour]
    matched = {i for i, _ in expected}
    expected += [(i, None) for _, _, i in left if i not in matched]
    for buckets in (1, 3):
        joined = interval_left_join(spark.createDataFrame(left, "k string, t timestamp, i int"),
                                    spark.createDataFrame(right, "n string, u timestamp, j int"),
                                    "k", "n", "t", "u", 3600, "1 minute", "1 minute", buckets)
        assert joined.columns == ["k", "t", "i", "n", "u", "j"]
        assert sorted(((r.i, r.j) for r in joined.collect()), key=str) == sorted(expected, key=str)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        keys = next(line for line in plan.splitlines() if "Join" in line)
        assert "_slot" in keys.split("]")[0]
