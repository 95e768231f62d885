"""Tables stored as several files, read one at a time and not in arrival order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from flowlane.operators.records import json_fields
from flowlane.plans import lines, people, purchases
from flowlane.sources.tables import FILES_PER_TRIGGER_CONF

JOBS = {
    "purchases": [purchases.purchases_dedup],
    "typed_lines": [lines.word_counts_per_batch, lines.batch_number_sum,
                    lines.processing_time_char_counts, lines.hourly_distinct_words_approx],
    "people_lines": [people.people_batch_count, people.first_name_batch_counts,
                     people.first_name_batch_reduce],
}


@pytest.fixture(scope="module")
def shuffled(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shuffled")
    for table in JOBS:
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        times = sorted(r[0] for r in rows.select("received").collect())
        cuts = [times[len(times) * i // 4] for i in range(4)] + [None]
        for i in (3, 0, 2, 1):
            part = rows.where(F.col("received") >= cuts[i])
            if cuts[i + 1] is not None:
                part = part.where(F.col("received") < cuts[i + 1])
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("table,job", [(t, j) for t, jobs in JOBS.items() for j in jobs],
                         ids=lambda x: getattr(x, "__name__", x))
def test_no_row_is_lost(spark, data_root, shuffled, table, job):
    def result(folder):
        return sorted(map(str, job(spark, folder).collect()))

    spark.conf.set(FILES_PER_TRIGGER_CONF, "1")
    try:
        found = result(shuffled)
    finally:
        spark.conf.unset(FILES_PER_TRIGGER_CONF)
    assert found == result(f"{data_root}/sf0.001")


def test_state_has_the_session_s_number_of_partitions(spark, data_root, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        lines.running_word_counts(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    settings = json.loads((tmp_path / "out/checkpoint/offsets/0").read_text().splitlines()[1])
    assert settings["conf"]["spark.sql.shuffle.partitions"] == "11"


def test_only_whole_json_objects_are_read(spark):
    # Texts made up for the test: only the first two are one JSON object.
    texts = ['{"Name":"a","N":1}', ' {"Name":"it\'s {} \\" [","N":"NaN"} ', '{"Name":"a"} junk }',
             '{"Name":"a"}{"Name":"b"}', "{'Name':'a'}", '{"Name":"a"},{"Name":"b"}', '{"Name":"a"', "[1]",
             '{"Name":"a"},"y":{}', "", "7", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = json_fields(df, "t", "Name string, N double", ["i"], "ok").orderBy("i").collect()
    assert [r.ok for r in found] == [True, True] + [False] * 10
    assert [(r.Name, r.N) for r in found[:3]] == [("a", 1.0), ('it\'s {} " [', None), (None, None)]
