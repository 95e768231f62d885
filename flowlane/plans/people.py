"""Person-record stream jobs: parsing with quarantine, filters, names, per-batch work.

Records are colon-separated ``id:firstName:middleName:lastName:gender:birthDate:
ssn:salary`` lines; see ``flowlane.operators.records.parse_person_lines`` for what
makes a line valid. A "batch" is the lines of one whole UTC second of arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions.time import completed_years
from flowlane.operators.records import PERSON_FIELDS, handle_invalid, parse_person_lines
from flowlane.operators.transforms import keep_above, stack_columns
from flowlane.plans.common import job_paths
from flowlane.plans.lines import arrival_window_aggregate
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming.sinks import (
    ParsedTable,
    append_to_table,
    read_lines_by_time,
    write_batches_by_time,
    write_each_batch,
)

SALARY_THRESHOLD = 80000
AGE_AS_OF = dt.date(2026, 3, 2)
PERSON_DDL = ("id INT, firstName STRING, middleName STRING, lastName STRING, gender STRING, "
              "birthDate DATE, ssn STRING, salary INT")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_person_lines(stream_table(spark, table_path(data_dir, "people_lines"),
                                           schema=schemas.TEXT_LINES))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where("is_valid")


def _append(spark: SparkSession, job: str, rows: DataFrame, output: str | None) -> DataFrame:
    paths = job_paths(spark, job, output)
    append_to_table(rows, paths.result, paths.checkpoint)
    return spark.read.parquet(paths.result)


# Every person line with its typed fields and a validity flag (DuckDB, over
# table people_lines).
PEOPLE_PARSED_SQL = """
WITH s AS (SELECT received, value, string_split(value, ':') AS f FROM people_lines),
t AS (
  SELECT received, value,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         f[2] AS firstName, f[3] AS middleName, f[4] AS lastName, f[5] AS gender,
         CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(f[6] AS DATE) END AS birthDate,
         f[7] AS ssn,
         CASE WHEN regexp_matches(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS INTEGER) END AS salary,
         len(f) AS n
  FROM s)
SELECT *, coalesce(n >= 8 AND id IS NOT NULL AND salary IS NOT NULL
                   AND birthDate IS NOT NULL, false) AS ok
FROM t
"""

# Valid person records (DuckDB, over table people_lines).
PEOPLE_SQL = f"""
SELECT received, id, firstName, middleName, lastName, gender, birthDate, ssn, salary
FROM ({PEOPLE_PARSED_SQL}) WHERE ok
"""


def people_lines_parse(spark: SparkSession, data_dir: str, on_error: str = "quarantine",
                       output: str | None = None) -> DataFrame:
    """Typed person rows. With ``on_error="quarantine"`` lines that do not parse go,
    with their raw text, to a folder of their own beside the valid rows (see
    ``streaming.sinks.ParsedTable``) instead of failing the job; ``drop``, ``null`` (keep the line, fields NULL) and ``fail`` are the other
    policies (see ``operators.records.handle_invalid``)."""
    paths = job_paths(spark, "people_lines_parse", output)
    parsed = _parsed(spark, data_dir)
    columns = ["received", *PERSON_FIELDS]
    if on_error == "quarantine":
        table = ParsedTable(parsed, paths.result, columns)
        write_each_batch(parsed, paths.checkpoint, table.write)
        return table.read()

    def save(batch: DataFrame, batch_id: int) -> None:
        kept = handle_invalid(batch, "is_valid", on_error, fields=PERSON_FIELDS,
                              message="person line does not parse")
        kept.select(*columns).write.mode("overwrite").parquet(f"{paths.result}/batch_id={batch_id}")

    write_each_batch(parsed, paths.checkpoint, save)
    return spark.read.parquet(paths.result).select(*columns)


PEOPLE_AGES_SQL = f"""
SELECT received, id, firstName || ' ' || lastName AS full_name,
       CAST(trunc((20260302 - (year(birthDate) * 10000 + month(birthDate) * 100
                               + day(birthDate))) / 10000) AS INTEGER) AS age
FROM ({PEOPLE_SQL})
"""


def people_ages(spark: SparkSession, data_dir: str, as_of: dt.date = AGE_AS_OF,
                output: str | None = None) -> DataFrame:
    """Full name and age in completed years (as of ``as_of``) of each person."""
    rows = _valid(spark, data_dir).select(
        "received", "id", F.concat_ws(" ", "firstName", "lastName").alias("full_name"),
        completed_years("birthDate", F.lit(as_of)).alias("age"))
    return _append(spark, "people_ages", rows, output)


SMALL_NAMES_SQL = f"""
SELECT received, id, 0 AS position, firstName AS name FROM ({PEOPLE_SQL})
UNION ALL
SELECT received, id, 1 AS position, middleName AS name FROM ({PEOPLE_SQL})
"""


def people_small_names(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Two rows per person: the first name (position 0), then the middle name (1)."""
    rows = stack_columns(_valid(spark, data_dir), ["firstName", "middleName"],
                         keep=["received", "id"])
    return _append(spark, "people_small_names", rows, output)


HIGH_INCOME_SQL = f"SELECT * FROM ({PEOPLE_SQL}) WHERE salary > 80000"


def high_income_people(spark: SparkSession, data_dir: str, threshold: int = SALARY_THRESHOLD,
                       output: str | None = None) -> DataFrame:
    """People whose salary exceeds ``threshold``."""
    rows = keep_above(_valid(spark, data_dir), "salary", threshold).select(
        "received", *PERSON_FIELDS)
    return _append(spark, "high_income_people", rows, output)


PEOPLE_BATCH_COUNT_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time,
       count(*) FILTER (WHERE ok) AS people
FROM ({PEOPLE_PARSED_SQL}) GROUP BY ALL
"""


def people_batch_count(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Valid person records per one-second batch (0 for a batch with none valid)."""
    paths = job_paths(spark, "people_batch_count", output)
    return arrival_window_aggregate(
        spark, _parsed(spark, data_dir), 1, [],
        [F.count(F.when(F.col("is_valid"), 1)).alias("people")],
        paths.result, paths.checkpoint)


FIRST_NAME_BATCH_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time, firstName, count(*) AS count
FROM ({PEOPLE_SQL}) GROUP BY ALL
"""


def first_name_batch_counts(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Frequency of each first name within every one-second batch."""
    paths = job_paths(spark, "first_name_batch_counts", output)
    return arrival_window_aggregate(
        spark, _valid(spark, data_dir), 1, ["firstName"],
        [F.count(F.lit(1)).alias("count")], paths.result, paths.checkpoint)


FIRST_NAME_BATCH_REDUCE_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time, firstName,
       CAST(count(*) AS INTEGER) AS total
FROM ({PEOPLE_SQL}) GROUP BY ALL
"""


def first_name_batch_reduce(spark: SparkSession, data_dir: str,
                            reducer: Callable[[Column], Column] = F.sum,
                            output: str | None = None) -> DataFrame:
    """Per one-second batch, a value of one per person combined by first name with
    ``reducer`` (an aggregate such as sum, max or min)."""
    paths = job_paths(spark, "first_name_batch_reduce", output)
    ones = _valid(spark, data_dir).select("received", "firstName", F.lit(1).alias("one"))
    return arrival_window_aggregate(
        spark, ones, 1, ["firstName"], [reducer(F.col("one")).alias("total")],
        paths.result, paths.checkpoint, merge=reducer).withColumn(
            "total", F.col("total").cast("int"))


PEOPLE_PER_BATCH_SQL = f"""
SELECT to_timestamp(floor(epoch(received))) AS batch_time, id, firstName, middleName,
       lastName, gender, birthDate, ssn, salary
FROM ({PEOPLE_SQL})
"""


def people_json_per_batch(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Save the people of each one-second batch as JSON lines of their own; read
    all batches back."""
    paths = job_paths(spark, "people_json_per_batch", output)
    rows = _valid(spark, data_dir).select("received", *PERSON_FIELDS)
    write_batches_by_time(rows, paths.result, paths.checkpoint, "received", 1, "json")
    saved = read_lines_by_time(spark, paths.result)
    return saved.select(F.timestamp_seconds("batch_second").alias("batch_time"),
                        F.from_json("value", PERSON_DDL).alias("person")).select("batch_time", "person.*")


# Invalid person lines with the first reason each fails (DuckDB, over people_lines).
PEOPLE_QUARANTINE_SQL = f"""
SELECT received, value,
       CASE WHEN n < 8 THEN 'fields' WHEN id IS NULL THEN 'id'
            WHEN birthDate IS NULL THEN 'birthDate' ELSE 'salary' END AS reason
FROM ({PEOPLE_PARSED_SQL})
WHERE NOT ok
"""


def people_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person lines the parser sets aside, each with the first check it fails:
    ``fields`` (fewer than eight), ``id``, ``birthDate`` or ``salary``."""
    parsed = parse_person_lines(read_table(spark, table_path(data_dir, "people_lines")))
    fields = F.size(F.split("value", ":", -1))
    reason = (F.when(fields < len(PERSON_FIELDS), "fields")
              .when(F.col("id").isNull(), "id")
              .when(F.col("birthDate").isNull(), "birthDate")
              .otherwise("salary"))
    return parsed.where(~F.col("is_valid")).select("received", "value", reason.alias("reason"))


# People, mean and median salary per gender and decade of age (DuckDB, over people_lines).
SALARY_REPORT_SQL = f"""
WITH p AS (
  SELECT DISTINCT value, gender, salary,
         CAST(trunc((20260302 - (year(birthDate) * 10000 + month(birthDate) * 100
                                 + day(birthDate))) / 10000) AS INTEGER) AS age
  FROM ({PEOPLE_PARSED_SQL}) WHERE ok AND birthDate <= DATE '2026-03-02')
SELECT gender, CAST(age - age % 10 AS INTEGER) AS age_from, count(*) AS people,
       avg(salary) AS avg_salary, median(salary) AS median_salary
FROM p GROUP BY ALL
"""


def people_salary_report(spark: SparkSession, data_dir: str,
                         as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Number of people, mean and median salary per gender and ten years of age.

    Lines delivered twice count once. People born after ``as_of`` are left out. The exact
    median is computed from counts per salary, which tasks add up before they are shuffled.
    """
    lines = read_table(spark, table_path(data_dir, "people_lines")).select("value").distinct()
    age = completed_years("birthDate", F.lit(as_of))
    people = parse_person_lines(lines).where(
        F.col("is_valid") & (F.col("birthDate") <= F.lit(as_of)))
    return people.groupBy("gender", (age - age % 10).alias("age_from")).agg(
        F.count(F.lit(1)).alias("people"), F.avg("salary").alias("avg_salary"),
        F.percentile("salary", 0.5).alias("median_salary"))
