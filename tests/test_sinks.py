import copy
import datetime as dt
import json

import pytest
from pyspark.sql import DataFrameWriter

from flowlane.plans import cars, lines
from flowlane.streaming.sinks import (
    BatchAppendTable,
    KeyedTable,
    VersionedResult,
    read_lines_by_time,
    write_batches_by_time,
)

CARS = ("Name string, Miles_per_Gallon double, Cylinders bigint, Displacement double, "
        "Horsepower bigint, Weight_in_lbs bigint, Acceleration double, Year string, "
        "Origin string, received timestamp")


def car(name, hp, minute, origin="USA"):
    return (name, 20.0, 4, 100.0, hp, 2000, 12.0, "1980-01-01", origin,
            dt.datetime(2026, 3, 2, 0, minute))


def test_keyed_table_keeps_newest_version_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    table.write(spark.createDataFrame([("a", 5), (None, 7)], "k string, v int"), 1)
    table.write(spark.createDataFrame([("a", 5), (None, 7)], "k string, v int"), 1)
    assert sorted(map(tuple, table.read().collect()), key=str) == [
        ("a", 5), ("b", 2), (None, 7)]
    compacted = table.compact_into(str(tmp_path / "compacted"))
    assert sorted(map(tuple, compacted.read().collect()), key=str) == [
        ("a", 5), ("b", 2), (None, 7)]


def test_batch_append_writes_a_replayed_batch_once(spark, tmp_path):
    target = BatchAppendTable(spark, str(tmp_path / "t"))
    batch = spark.createDataFrame([("x",), ("x",)], "v string")
    target.append(batch, 0)
    target.append(batch, 0)
    target.append(batch, 1)
    assert sorted((r.v, r.batch_id) for r in target.read().collect()) == [
        ("x", 0), ("x", 0), ("x", 1), ("x", 1)]


def test_keyed_upserts_resolve_by_latest_arrival(spark, tables):
    # Names with an apostrophe and non-ASCII text; a NULL write clears the value;
    # equal arrival times prefer the largest non-NULL horsepower.
    rows = [car("d'arbo gt", 100, 1), car("d'arbo gt", None, 2), car("vélora", 90, 1),
            car("vélora", 120, 3), car("vélora", None, 3), car("vélora", 110, 3),
            car("solo", None, 5)]
    data = tables("cars", rows, CARS)
    expected = {("d'arbo gt", None), ("vélora", 120), ("solo", None)}
    assert {tuple(r) for r in cars.cars_keyed_upsert(spark, data).collect()} == expected
    assert {tuple(r) for r in cars.cars_row_writer_upsert(spark, data).collect()} == expected


def test_jdbc_style_append_tags_rows_with_their_batch(spark, tables):
    data = tables("cars", [car("a", 1, 1), car("a", 1, 1)], CARS)
    got = cars.cars_jdbc_append(spark, data).collect()
    assert [(r.Name, r.batch_id) for r in got] == [("a", 0), ("a", 0)]


def test_restart_from_checkpoint_neither_loses_nor_repeats_rows(spark, tmp_path):
    from flowlane.streaming.sinks import append_to_table

    source = tmp_path / "lines"
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    schema = "received timestamp, value string"
    t = dt.datetime(2026, 3, 2)

    def run():
        stream = spark.readStream.schema(schema).parquet(str(source))
        append_to_table(lines.short_lines(stream), out, checkpoint)

    spark.createDataFrame([(t, "ab"), (t, "toolong")], schema).write.parquet(str(source))
    run()
    run()
    spark.createDataFrame([(t, ""), (t, "cd")], schema).write.mode("append").parquet(str(source))
    run()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["", "ab", "cd"]


def test_published_messages(spark, tables):
    data = tables("cars", [car("ølund gt", 100, 1, None), car("café", 1, 2, "Europe")], CARS)
    upper = {(r.topic, r.key, r.value) for r in cars.kafka_publish_upper_names(spark, data)
             .collect()}
    assert upper == {("cars_upper", "ØLUND GT", "ølund gt"), ("cars_upper", "CAFÉ", "café")}
    as_json = {r.value for r in cars.kafka_publish_car_json(spark, data).collect()}
    assert as_json == {'{"Name":"ølund gt","Year":"1980-01-01"}',
                       '{"Name":"café","Year":"1980-01-01","Origin":"Europe"}'}


def test_item_totals_catch_up_resumes_where_it_stopped(spark, tmp_path):
    from flowlane.plans.purchases import item_totals_catch_up

    schema = "id string, time timestamp, item string, quantity int, received timestamp"
    t = dt.datetime(2026, 3, 2)
    source, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [("a", t, "Lamp", 2, t), ("b", t, None, None, t), ("c", t, "Lamp", None, t)]
    second = [("d", t, "Lamp", 5, t), ("e", t, "Tea", 1, t), ("e", t, "Tea", 1, t)]
    spark.createDataFrame(first, schema).write.parquet(source)
    item_totals_catch_up(spark, source, out, checkpoint)
    item_totals_catch_up(spark, source, out, checkpoint)
    spark.createDataFrame(second, schema).write.mode("append").parquet(source)
    item_totals_catch_up(spark, source, out, checkpoint)
    got = {tuple(r) for r in VersionedResult(spark, out).read().collect()}
    assert got == {("Lamp", 3, 7), (None, 1, None), ("Tea", 2, 2)}


def test_item_totals_keep_few_state_partitions(spark, tmp_path):
    from flowlane.plans.purchases import item_totals_catch_up

    source, checkpoint = str(tmp_path / "in"), tmp_path / "cp"
    spark.createDataFrame([("Lamp", 2), ("Tea", 1)], "item string, quantity int").write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        item_totals_catch_up(spark, source, str(tmp_path / "out"), str(checkpoint))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((checkpoint / "state/0").glob("[0-9]*"))) == 16


class FakeDatabase:
    """Tables as lists of rows, and connections whose changes last once committed."""

    def __init__(self):
        self.tables = {}
        self.fail_on = None

    def write(self, writer, url, table, mode=None, properties=None):
        assert mode == "overwrite"
        self.tables[table] = writer._df.collect()

    def connect(self):
        self.changed = copy.copy(self.tables)
        return self

    cursor = rollback = close = lambda self: self

    def commit(self):
        self.tables = self.changed

    def execute(self, statement):
        words = statement.split()
        if words[0] == self.fail_on:
            raise ConnectionError("the database went away")
        if words[0] == "CREATE":
            self.changed.setdefault(words[5], [])
        elif words[0] == "DELETE":
            run, batch = words[6].strip("'"), int(words[-1])
            self.changed[words[2]] = [r for r in self.changed[words[2]]
                                      if (r.run_id, r.batch_id) != (run, batch)]
        else:
            assert words[0] == "INSERT"
            self.changed[words[2]] = self.changed[words[2]] + self.changed[words[-1]]


def test_database_append_survives_crashes_replays_and_new_runs(spark, tmp_path, monkeypatch):
    database = FakeDatabase()
    monkeypatch.setattr(DataFrameWriter, "jdbc",
                        lambda writer, *args, **named: database.write(writer, *args, **named))
    target = BatchAppendTable(spark, "items", "jdbc:made-up", connect=database.connect)
    first, second = f"{1:032x}", f"{2:032x}"
    batch = spark.createDataFrame([("x",), ("x",), ("it's",)], "v string")

    def values():
        return sorted(r.v for r in database.tables.get("items", []))

    database.fail_on = "INSERT"
    with pytest.raises(ConnectionError):
        target.append(batch, 0, first)
    assert values() == []
    database.fail_on = None
    for _ in range(2):
        target.append(batch, 0, first)
        assert values() == ["it's", "x", "x"]
    target.append(batch, 0, second)
    target.append(batch.limit(0), 1, second)
    assert values() == ["it's", "it's", "x", "x", "x", "x"]

    # A stream gives its own id, the same after a restart.
    source = str(tmp_path / "in")
    for _ in range(2):
        batch.coalesce(1).write.mode("append").parquet(source)
        target.run(spark.readStream.schema("v string").parquet(source), str(tmp_path / "cp"))
    streamed = {(r.run_id, r.batch_id) for r in database.tables["items"]}
    assert len(values()) == 12 and len({run for run, _ in streamed}) == 3


@pytest.mark.parametrize("fmt", ["text", "json"])
def test_each_second_is_one_file_and_a_replay_replaces_it(spark, tmp_path, fmt):
    rows = [(dt.datetime(2026, 3, 2, 0, 0, i % 5, i), f" line {i}é ") for i in range(40)] + [
        (dt.datetime(2026, 3, 2), "")]
    source, out = str(tmp_path / "in"), tmp_path / "out"
    spark.createDataFrame(rows, "received timestamp, value string").repartition(4).write.parquet(source)
    for run in range(2):  # a new checkpoint delivers the same first batch again
        write_batches_by_time(spark.readStream.schema("received timestamp, value string").parquet(source),
                              str(out), str(tmp_path / f"cp{run}"), "received", 1, fmt)
    files = [p for p in out.glob("micro_batch=0/batch_second=*/*")]
    assert len(files) == 5
    got = read_lines_by_time(spark, str(out)).collect()
    start = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    lines_of = {v: start + t.second for t, v in rows}
    assert sorted(json.loads(r.value)["value"] if fmt == "json" else r.value for r in got) == sorted(lines_of)
    if fmt == "text":
        assert {r.value: r.batch_second for r in got} == lines_of
    assert spark.read.text(str(out)).count() == 41
