import datetime as dt
import math
import os

from pyspark.sql import functions as F

from flowlane.plans import lines, members, purchases


def test_hourly_distinct_words_within_ten_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = {r.window_start: r.distinct_words
              for r in lines.hourly_distinct_words_approx(spark, data).collect()}
    exact_df = (spark.read.parquet(f"{data}/typed_lines.parquet")
                .select(F.window("received", "1 hour").start.alias("h"),
                        F.explode(F.split("value", " ")).alias("w"))
                .where(F.col("w") != "").groupBy("h").agg(F.countDistinct("w").alias("n")))
    exact = {r.h: r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - n) <= 0.1 * n for h, n in exact.items())


def test_quantiles_are_within_the_rank_error(spark, data_root):
    data = f"{data_root}/odd"
    got = {r.item: r for r in purchases.item_quantity_quantiles_approx(spark, data).collect()}
    values = {}
    for r in spark.read.parquet(f"{data}/purchases.parquet").where("quantity IS NOT NULL") \
            .select("item", "quantity").collect():
        values.setdefault(r.item, []).append(r.quantity)
    assert got.keys() == values.keys()
    for item, qs in values.items():
        qs.sort()
        n = len(qs)
        assert got[item].rows == n
        for q, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(qs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_member_documents_round_trip(spark, tables):
    # Made-up member documents, some deliberately malformed.
    values = ['{"name": "Zoë O\'Dowd", "age": 41}', '{"name": "Ann", "age": "42"}',
              '{"name": "Bo", "age": null, "city": "Orrin Falls"}', '{"name": "Cy"}',
              '{"name": "Di", "age": 30', "not json", '{"name": "Ann", "age": 7}',
              '{"name": "Ann", "age": 7}', '{"name": "Eve", "age": 2.5}']
    data = tables("member_docs", [(v,) for v in values], "value string")
    stored = members.member_docs_store(spark, data).collect()
    assert len({r._id for r in stored}) == len(stored) == 7
    assert sorted(((r.name, r.age, r.city) for r in stored), key=repr) == sorted([
        ("Zoë O'Dowd", 41, None), ("Ann", None, None), ("Bo", None, "Orrin Falls"),
        ("Cy", None, None), ("Ann", 7, None), ("Ann", 7, None), ("Eve", None, None)], key=repr)
    first = [tuple(r) for r in members.member_docs_first_five(spark, data, n=3).collect()]
    assert first == [("Ann", None, None), ("Ann", 7, None), ("Ann", 7, None)]
    avg = members.member_age_average(spark, data).first()
    assert (avg.docs, avg.with_age, avg.avg_age) == (7, 3, 55 / 3)


def test_inferred_json_scan_keeps_bad_lines_and_number_text(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "part.json").write_text(
        '{"name": "A", "age": 42}\n{"name": "B", "age": "7"}\n{"name": "C"\n'
        '{"name": "D", "age": 4.50, "city": "X"}\n', encoding="utf-8")
    got = [tuple(r) for r in members.scan_member_json(spark, str(folder)).collect()]
    assert got == [(None, "42", None, "A"), (None, "7", None, "B"),
                   ('{"name": "C"', None, None, None), (None, "4.50", "X", "D")]


def test_arrival_delays_against_brute_force(spark, data_root):
    data = f"{data_root}/odd"
    got = {r.day: r for r in purchases.purchase_arrival_delays(spark, data).collect()}
    per_day = {}
    for r in spark.read.parquet(f"{data}/purchases.parquet").where("time IS NOT NULL") \
            .select("time", "received").collect():
        day = dt.datetime(r.time.year, r.time.month, r.time.day)
        per_day.setdefault(day, []).append((r.received - r.time).total_seconds())
    assert got.keys() == per_day.keys()
    for day, delays in per_day.items():
        delays.sort()
        n, row = len(delays), got[day]
        assert (row.rows, row.late_rows) == (n, sum(d > 600 for d in delays))
        assert math.isclose(row.max_delay_s, delays[-1], abs_tol=1e-6)
        assert math.isclose(row.mean_delay_s, sum(delays) / n, rel_tol=1e-9)
        for q, v in ((0.5, row.p50_delay_s), (0.9, row.p90_delay_s), (0.99, row.p99_delay_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(delays) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
