"""Sessions, last clicks, demand alerts, dead letters and versioned results on small streams.

All events, purchases and messages are made up. Each file is a batch of its own, so state is
carried over batches and a second run resumes after the first.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlane.operators.joins import last_before
from flowlane.plans.cars import LoadedMessages, car_messages_dead_letters
from flowlane.plans.events import purchase_last_click, user_sessions
from flowlane.plans.purchases import item_demand_alerts, item_totals_update_changes
from flowlane.sources import schemas
from flowlane.streaming.sinks import VersionedResult

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.UTC)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def minutes(time: dt.datetime | None) -> float | None:
    return None if time is None else round((time.replace(tzinfo=dt.UTC) - NOON).total_seconds() / 60, 3)


@pytest.fixture
def arriving(spark, tmp_path):
    """A stream that takes one file per batch, and a function that adds a file."""
    def start(schema: str):
        folder = tmp_path / "arriving"
        folder.mkdir(exist_ok=True)

        def add(rows: list) -> None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))

        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder)), add
    return start


def test_a_late_event_joins_two_sessions(spark, arriving, tmp_path):
    stream, add = arriving(schemas.EVENTS)

    def run() -> set:
        rows = user_sessions(spark, "", events=stream, output=str(tmp_path / "out")).collect()
        return {(r.user_id, minutes(r.session_start), minutes(r.session_end), r.events, r.purchases,
                 r.purchase_value) for r in rows}

    add([(1, at(0), 7, "view", 1.0), (2, at(50), 7, "purchase", 2.0), (3, at(0), None, "view", 1.0),
         (4, None, 7, "view", 1.0), (5, at(0), 8, "purchase", None), (6, at(30), 8, "Purchase", 9.0),
         (7, at(60) + dt.timedelta(microseconds=1), 8, "purchase", 4.0)])
    # Exactly 30 minutes apart is one session, a microsecond more is two.
    assert run() == {(7, 0, 0, 1, 0, None), (7, 50, 50, 1, 1, 2.0), (8, 0, 30, 2, 1, None), (8, 60, 60, 1, 1, 4.0)}
    add([(8, at(25), 7, "purchase", 3.0), (8, at(25), 7, "purchase", 3.0)])
    assert {r for r in run() if r[0] == 7} == {(7, 0.0, 50.0, 4, 3, 8.0)}


def test_last_click(spark, arriving, tmp_path):
    stream, add = arriving(schemas.EVENTS)
    add([(1, at(0), 7, "click", None), (2, at(0), 7, "click", None), (3, at(0), 7, "purchase", 5.0),
         (4, at(1440), 7, "purchase", 5.0), (5, at(1441), 7, "purchase", 5.0), (5, at(1441), 7, "purchase", 5.0),
         (6, at(10), None, "purchase", 1.0), (7, None, 7, "purchase", 1.0), (8, at(-1), 7, "purchase", 1.0),
         (9, at(5), None, "click", None), (10, at(9), 8, "click", None)])

    def run() -> list:
        rows = purchase_last_click(spark, "", events=stream, output=str(tmp_path / "out")).collect()
        return sorted((r.event_id, r.click_id, minutes(r.click_ts)) for r in rows)

    assert run() == [(3, 2, 0), (4, 2, 0), (5, None, None), (5, None, None), (6, None, None),
                     (7, None, None), (8, None, None)]
    add([(11, at(700), 7, "click", None)])
    assert run()[1:4] == [(4, 11, 700), (5, 11, 700), (5, 11, 700)]


def test_a_very_active_key_is_sliced(spark):
    """The last click may lie many slices back, and most slices hold one row."""
    left = spark.range(2000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 977).alias("t"), "id")
    right = spark.range(0, 2000, 170).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 977).alias("r"),
                                             F.col("id").alias("click"))
    found = last_before(left, right, "k", "t", "r", ["click"], 10**9)
    assert found.where(F.col("click") != F.col("id") - F.col("id") % 170).count() == 0
    assert found.count() == 2000


def test_demand_alerts_take_copies_and_late_purchases(spark, arriving, tmp_path):
    stream, add = arriving(schemas.PURCHASES)

    def run() -> list:
        rows = item_demand_alerts(spark, "", purchases=stream, output=str(tmp_path / "out")).collect()
        return sorted((minutes(r.window_start), r["item"], r.units, r.prior_units) for r in rows)

    sold = [(f"a{h}", at(60 * h), "Lamp", 1, NOON) for h in range(30)]
    burst = [(f"b{i}", at(60 * 30 + i), " LAMP ", 2, NOON) for i in range(2)]
    add([*sold, *burst, ("n", None, "lamp", 99, NOON), ("m", at(1800), None, 99, NOON), ("q", at(1800), "lamp", None, NOON)])
    # 4 units against 24 in the day before: over 3 times one unit an hour.
    assert run() == [(1800, "lamp", 4, 24)]
    add([*burst, *sold[:5]])
    assert run() == [(1800, "lamp", 4, 24)]
    add([("late", at(60 * 20), "lamp", 8, NOON)])
    assert run() == []  # 4 units are not over 3 times 32 / 24


def test_dead_letters(spark, arriving, tmp_path):
    stream, add = arriving(schemas.MESSAGES)
    right = ['{"Name": "a", "Horsepower": 140, "Miles_per_Gallon": 1e1}', "{}", '{"Name": null, "other": [1]}',
             '{"Cylinders": -9223372036854775808, "Displacement": 3, "name": 5}']
    wrong = ['{"Horsepower": "140"}', '{"Cylinders": 4.0}', '{"Cylinders": 4e0}', '{"Year": 1970}', '{"Name": {}}',
             '{"Weight_in_lbs": 9223372036854775808}', '{"Acceleration": true}', '{"Displacement": [1]}']
    broken = ['{"Name": "a"', "", "[]", "1", '{"Name": "a"} x', "{'Name': 'a'}", "null"]

    def messages(values: list[bytes], start: int) -> list[tuple]:
        return [(None, v, "cars", 0, start + i, NOON, 0) for i, v in enumerate(values)]

    def run() -> tuple[dict, list]:
        dead = car_messages_dead_letters(spark, "", messages=stream, output=str(tmp_path / "out")).collect()
        cars = LoadedMessages(spark, f"{tmp_path}/out/result").cars().orderBy("source_offset").collect()
        assert all(r.topic == "cars_dead_letters" and r.key is None for r in dead)
        assert len({r.source_offset for r in [*dead, *cars]}) == len(dead) + len(cars)
        return {bytes(r.value): r.reason for r in dead}, cars

    add(messages([v.encode() for v in right + wrong], 0))
    dead, cars = run()
    assert dead == {v.encode(): "wrong_type" for v in wrong}
    assert [(c.Name, c.Horsepower, c.Miles_per_Gallon, c.Cylinders, c.Displacement) for c in cars] == [
        ("a", 140, 10.0, None, None), (None,) * 5, (None,) * 5, (None, None, None, -(1 << 63), 3.0)]
    add(messages([*(v.encode() for v in broken), b'{"Name": "\xff"}'], 100))
    dead, again = run()
    assert again == cars
    assert {v for v, reason in dead.items() if reason == "not_json"} == {
        *(v.encode() for v in broken), b'{"Name": "\xff"}'}


def test_a_failed_write_leaves_the_old_result(spark, tmp_path):
    result = VersionedResult(spark, str(tmp_path / "result"))
    assert not result.exists()
    result.publish(spark.range(3), 0)
    with pytest.raises(PySparkException):
        result.publish(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), 1)
    assert result.read().count() == 3
    result.publish(spark.range(5), 1)
    result.publish(spark.range(5), 1)
    assert result.read().count() == 5


def test_changed_totals_are_merged_by_key(spark, arriving, tmp_path):
    """Rows of an hour that arrive in a later batch replace that hour's row."""
    stream, add = arriving(schemas.PURCHASES)

    def run() -> list:
        rows = item_totals_update_changes(spark, "", purchases=stream, output=str(tmp_path / "out")).collect()
        return sorted((minutes(r.batch_start), r["item"] or "", r.rows, r.total_qty) for r in rows)

    add([("a", NOON, "lamp", 2, at(5)), ("b", NOON, "lamp", None, at(70)), ("c", NOON, None, None, at(70))])
    assert run() == [(0, "lamp", 1, 2), (60, "", 1, None), (60, "lamp", 2, 2)]
    add([("d", NOON, "lamp", 3, at(10)), ("a", NOON, "lamp", 2, at(130))])
    assert run() == [(0, "lamp", 2, 5), (60, "", 1, None), (60, "lamp", 3, 5), (120, "lamp", 4, 7)]
