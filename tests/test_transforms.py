from pyspark.sql import functions as F

from flowlane.operators.aggregates import aggregate_column, count_by, count_rows, reduce_by_key
from flowlane.operators.transforms import (
    above,
    first_rows,
    keep_short,
    stack_columns,
    token_rows,
    word_rows,
)


def test_thresholds_and_missing_values(spark):
    hp = [130, 165, 150, 150, 140, 198, 220, 215, 225, 190, None]
    df = spark.createDataFrame([(h,) for h in hp], "hp bigint")
    assert df.where(above("hp", 140, missing_as=0)).count() == 8
    assert df.where(above("hp", 140)).count() == 8
    mean = aggregate_column(df, "hp", F.avg, "m").first().m
    assert round(mean, 1) == 178.3


def test_short_lines_words_and_tokens(spark):
    df = spark.createDataFrame([("",), ("12345",), ("123456",), ("a  b  ",)], "value string")
    assert [r.value for r in keep_short(df, "value", 5).collect()] == ["", "12345"]
    assert [r.word for r in word_rows(df).collect()] == ["12345", "123456", "a", "b"]
    tokens = [(r.position, r.word) for r in token_rows(df.where("value = 'a  b  '")).collect()]
    assert tokens == [(0, "a"), (1, ""), (2, "b")]


def test_stacking_keeps_duplicates_and_order(spark):
    df = spark.createDataFrame([(1, "Ann", "Ann"), (2, "Bo", "")], "id int, f string, m string")
    got = [tuple(r) for r in stack_columns(df, ["f", "m"], keep=["id"]).collect()]
    assert got == [(1, 0, "Ann"), (1, 1, "Ann"), (2, 0, "Bo"), (2, 1, "")]


def test_counts_and_reductions_per_batch(spark):
    # Two batches of names: [a, a] then [a].
    first = spark.createDataFrame([("a",), ("a",)], "name string")
    second = spark.createDataFrame([("a",)], "name string")
    assert count_by(first, ["name"]).first()["count"] == 2
    assert count_by(second, ["name"]).first()["count"] == 1
    assert count_by(first.unionByName(second), ["name"]).first()["count"] == 3
    ones = first.withColumn("one", F.lit(1))
    assert reduce_by_key(ones, ["name"], "one", F.sum, "total").first().total == 2
    assert count_rows(first).first()["count"] == 2


def test_first_rows_in_order(spark):
    df = spark.createDataFrame([("b", 1), ("a", None), ("a", 3), ("c", 0)], "n string, a int")
    got = [tuple(r) for r in first_rows(df, [F.col("n"), F.col("a").asc_nulls_first()], 3)
           .collect()]
    assert got == [("a", None), ("a", 3), ("b", 1)]
