"""Funnels, alerts, histories, silences, forecasts and correlations on small tables.

All rows are made up. Each file of a stream is a batch of its own.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlane.plans.cars import car_horsepower_history
from flowlane.plans.events import purchase_funnel, region_daily_revenue, spending_alerts, unusual_purchases
from flowlane.plans.feeds import daily_silence
from flowlane.plans.purchases import item_purchase_forecast
from flowlane.sources import schemas

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.UTC)
MICROSECOND = dt.timedelta(microseconds=1)


def at(hours: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


def hours(time: dt.datetime | None) -> float | None:
    return None if time is None else (time.replace(tzinfo=dt.UTC) - NOON).total_seconds() / 3600


@pytest.fixture
def arriving(spark, tmp_path):
    """A stream that takes one file per batch, and a function that adds a file."""
    def start(schema: str):
        folder = tmp_path / "arriving"
        folder.mkdir()

        def add(rows: list) -> None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))

        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder)), add
    return start


def test_funnel_bounds(spark, arriving, tmp_path):
    stream, add = arriving(schemas.EVENTS)

    def run() -> list:
        rows = purchase_funnel(spark, "", events=stream, output=str(tmp_path / "out")).collect()
        return sorted((r.day.day, r.viewers, r.clickers, r.buyers) for r in rows)

    add([(1, at(0), 1, "view", None), (2, at(1), 1, "click", None), (3, at(24), 1, "purchase", None),
         # A purchase a microsecond too late, and steps at the very same time.
         (4, at(0), 2, "view", None), (5, at(24), 2, "click", None), (6, at(24) + MICROSECOND, 2, "purchase", None),
         (7, at(0), 3, "view", None), (8, at(0), 3, "click", None), (9, at(0), 3, "purchase", None),
         (10, at(0), 4, "view", None), (11, at(2), 4, "purchase", None), (12, at(3), 4, "click", None),
         (13, at(0), None, "view", None), (14, None, 5, "view", None), (15, at(0), 6, None, None)])
    assert run() == [(2, 4, 3, 1)]
    add([(16, at(1), 4, "click", None), (16, at(1), 4, "click", None), (17, at(20), 3, "view", None)])
    assert run() == [(2, 4, 3, 2), (3, 1, 0, 0)]


def test_region_revenue_counts_each_purchase_once(spark, arriving, tables, tmp_path):
    tables("customer", [(1, 10), (2, 11), (3, None), (4, 12)], "c_custkey BIGINT, c_nationkey INT")
    tables("nation", [(10, "N", 0), (11, "M", 0), (12, "O", 9)], "n_nationkey INT, n_name STRING, n_regionkey INT")
    folder = tables("region", [(0, "ASIA")], "r_regionkey INT, r_name STRING")
    stream, add = arriving(schemas.EVENTS)
    first = [(1, at(0), 1, "purchase", 2.0), (2, at(0), 1, "purchase", 3.0), (3, at(1), 2, "purchase", None)]
    add(first)
    add([*first, (4, at(0), 3, "purchase", None), (5, at(0), 4, "purchase", None), (6, at(0), None, "purchase", None),
         (7, at(0), 99, "purchase", None), (8, at(0), 1, "Purchase", 1.0), (9, None, 1, "purchase", 1.0)])
    rows = region_daily_revenue(spark, folder, events=stream, output=str(tmp_path / "out")).collect()
    assert {(r.region, r.purchases, r.buyers, r.revenue) for r in rows} == {("ASIA", 3, 2, 5.0), (None, 4, 3, None)}


def test_late_purchases_change_the_alerts(spark, arriving, tmp_path):
    stream, add = arriving(schemas.EVENTS)

    def run() -> list:
        rows = unusual_purchases(spark, "", events=stream, output=str(tmp_path / "out")).collect()
        return sorted((r.event_id, r.prior_purchases, r.prior_mean) for r in rows)

    usual = [(i, at(i), 1, "purchase", 10.0) for i in range(4)]
    add([*usual, (50, at(50), 1, "purchase", 99.0), *[(i, at(i), 2, "purchase", 5.0) for i in range(60, 66)],
         (70, at(70), 2, "purchase", 6.0), (71, at(70), 2, "purchase", 5.001)])
    assert run() == [(70, 6, 5.0)]
    add([*usual, (9, at(9), 1, "purchase", 10.0), (10, at(50), 1, "purchase", 10.0)])
    assert run() == [(50, 5, 10.0), (70, 6, 5.0)]


def test_alerts_equal_a_plain_loop(spark):
    """Large values that vary little, many of them in one hour."""
    values = np.random.default_rng(3).normal(1e6, 1, 400).round(3)
    rows = [(i, 1, at(i // 100) + dt.timedelta(seconds=i % 100 // 2), float(v)) for i, v in enumerate(values)]
    found = spending_alerts(spark.createDataFrame(rows, "event_id BIGINT, user_id BIGINT, ts TIMESTAMP, value DOUBLE"),
                            factor=1)
    want = {}
    for event, _, ts, value in rows:
        earlier = np.array([v for _, _, t, v in rows if t < ts])
        if len(earlier) >= 5 and value > earlier.mean() + earlier.std(ddof=1) + 0.001:
            want[event] = (len(earlier), pytest.approx(earlier.mean() + earlier.std(ddof=1), abs=1e-6))
    assert want and {r.event_id: (r.prior_purchases, r.value_limit) for r in found.collect()} == want


def test_a_late_listing_splits_a_period(spark, arriving, tmp_path):
    stream, add = arriving("Name STRING, Horsepower BIGINT, received TIMESTAMP")

    def run(name: str) -> list:
        rows = car_horsepower_history(spark, "", cars=stream, output=str(tmp_path / "out")).where(F.col("Name") == name)
        return sorted((hours(r.valid_from), r.Horsepower, hours(r.valid_to)) for r in rows.collect())

    add([("a", 100, at(0)), ("a", None, at(0)), ("a", 90, at(0)), ("a", 100, at(90)), ("a", None, at(100)),
         ("a", None, at(200)), ("b", None, at(5))])
    assert run("a") == [(0, 100, 100), (100, None, None)]
    add([("a", 120, at(50)), ("a", 100, at(0))])
    assert run("a") == [(0, 100, 50), (50, 120, 90), (90, 100, 100), (100, None, None)]
    assert run("b") == [(5, None, None)]


def test_silence_at_the_edges_of_a_day(spark):
    midnight = at(12)
    rows = [("a", at(0)), ("a", at(0)), ("a", midnight), ("b", at(13) + MICROSECOND), ("a", at(60))]
    found = daily_silence(spark.createDataFrame(rows, "feed STRING, at TIMESTAMP"), ["b", "c"])
    got = {(r.feed, r.day.day): (r.rows, r.longest_silence) for r in found.collect()}
    assert got == {
        ("a", 2): (2, 43200.0), ("a", 3): (1, 86400.0), ("a", 4): (0, 86400.0), ("a", 5): (1, 86400.0),
        ("b", 2): (0, 86400.0), ("b", 3): (1, 82799.999999), ("b", 4): (0, 86400.0), ("b", 5): (0, 86400.0),
        **{("c", day): (0, 86400.0) for day in range(2, 6)}}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_a_constant_rate(spark, data_root, scale):
    """Held-out accuracy: the week after the forecast was made."""
    folder = f"{data_root}/{scale}"
    start = dt.datetime(2026, 3, 23, tzinfo=dt.UTC)
    forecast = item_purchase_forecast(spark, folder, start).toPandas()
    bought = spark.read.parquet(f"{folder}/purchases.parquet").where("time IS NOT NULL AND item IS NOT NULL").select(
        "id", "received", F.lower(F.trim("item")).alias("item"), F.date_trunc("hour", "time").alias("window_start"),
        "time").dropDuplicates(["id"]).toPandas()
    limit = start.replace(tzinfo=None)
    past = bought[(bought.time < limit) & (bought.received < limit)]
    assert len(forecast) == past["item"].nunique() * 168 == len(forecast.drop_duplicates(["item", "window_start"]))
    assert (forecast.forecast >= 0).all() and np.isfinite(forecast.forecast).all()
    real = bought.groupby(["item", "window_start"]).size().rename("real")
    judged = forecast.join(real, on=["item", "window_start"]).fillna({"real": 0})
    constant = judged["item"].map(past.groupby("item").size()) / ((limit - past.time.min()).total_seconds() / 3600)
    assert ((judged.forecast - judged.real) ** 2).mean() < ((constant - judged.real) ** 2).mean()


def test_forecast_without_or_with_one_past_purchase(spark, tables):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.UTC)
    folder = tables("purchases", [("a", at(-0.5), " Lamp", 1, at(-0.5)), ("b", at(-1), "lamp", 1, at(0)),
                                  ("c", at(0), "bed", 1, at(-1))], schemas.PURCHASES)
    rows = item_purchase_forecast(spark, folder, start).collect()
    assert {r["item"] for r in rows} == {"lamp"} and len(rows) == 168
    assert item_purchase_forecast(spark, folder, start - dt.timedelta(days=9)).count() == 0
