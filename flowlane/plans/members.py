"""Member documents: JSON strings parsed and stored as documents, read back, scanned.

Each input value should be one JSON object ``{"name": ..., "age": ...}``, perhaps
with a ``city``. Values that are not one whole JSON object are set aside, never
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators.records import json_fields, parse_json_fields
from flowlane.operators.transforms import first_rows
from flowlane.plans.common import job_paths
from flowlane.sources.files import json_lines_inferred
from flowlane.sources.tables import read_table, table_path

MEMBER_DDL = "name STRING, age BIGINT, city STRING"
STORED_DDL = "_id STRING, name STRING, age BIGINT, city STRING"


def parse_member_docs(docs: DataFrame, value_col: str = "value") -> DataFrame:
    """Documents with ``name`` and ``city`` (JSON strings only), ``age`` (only when a
    JSON integer), plus ``is_document`` (the value is one whole JSON object)."""
    return json_fields(docs, F.col(value_col), MEMBER_DDL, keep=docs.columns,
                       valid_col="is_document")


def store_member_docs(spark: SparkSession, docs: DataFrame, store: str, rejects: str,
                      store_format: str | None = None,
                      store_options: dict[str, str] | None = None) -> None:
    """Append parsed documents to a document store, each with a new ``_id``.

    With ``store_format`` (e.g. ``mongodb``) documents go to that store; otherwise
    they are JSON lines in ``store``. Values that are not documents go to
    ``rejects`` with their raw text.
    """
    parsed = parse_member_docs(docs)
    stored = parsed.where("is_document").select(
        F.expr("uuid()").alias("_id"), "name", "age", "city")
    if store_format:
        (stored.write.format(store_format).options(**(store_options or {}))
         .mode("append").save())
    else:
        stored.write.mode("append").json(store)
    parsed.where(~F.col("is_document")).select("value").write.mode("append").text(rejects)


def read_member_docs(spark: SparkSession, store: str) -> DataFrame:
    """Stored documents read back as a table; missing fields read as NULL."""
    return spark.read.schema(STORED_DDL).json(store)


def member_docs_store(spark: SparkSession, data_dir: str,
                      output: str | None = None) -> DataFrame:
    """Store the member documents and return the store's content."""
    paths = job_paths(spark, "member_docs_store", output)
    docs = read_table(spark, table_path(data_dir, "member_docs"))
    store_member_docs(spark, docs, paths.result, paths.side("rejects"))
    return read_member_docs(spark, paths.result)


MEMBER_DOCS_FIRST_SQL = """
WITH d AS (
  SELECT CASE WHEN json_type(value, '$.name') = 'VARCHAR'
              THEN json_extract_string(value, '$.name') END AS name,
         CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(value, '$.age') AS BIGINT) END AS age,
         CASE WHEN json_type(value, '$.city') = 'VARCHAR'
              THEN json_extract_string(value, '$.city') END AS city
  FROM member_docs WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT name, age, city FROM d ORDER BY name, age NULLS FIRST LIMIT 5
"""


def member_docs_first_five(spark: SparkSession, data_dir: str, n: int = 5,
                           output: str | None = None) -> DataFrame:
    """The first ``n`` stored documents by name (code-point order), then age with
    NULL first. Each task keeps only its own first ``n`` before they are merged."""
    paths = job_paths(spark, "member_docs_first_five", output)
    docs = read_table(spark, table_path(data_dir, "member_docs"))
    store_member_docs(spark, docs, paths.result, paths.side("rejects"))
    order = [F.col("name").asc(), F.col("age").asc_nulls_first()]
    return first_rows(read_member_docs(spark, paths.result), order, n).select(
        "name", "age", "city")


MEMBER_AGE_AVERAGE_SQL = """
WITH d AS (
  SELECT CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(value, '$.age') AS BIGINT) END AS age
  FROM member_docs WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT count(*) AS docs, count(age) AS with_age, avg(age) AS avg_age FROM d
"""


def member_age_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents would be stored, how many have an integer age, and the
    mean of those ages."""
    parsed = parse_member_docs(read_table(spark, table_path(data_dir, "member_docs")))
    return parsed.where("is_document").agg(
        F.count(F.lit(1)).alias("docs"), F.count("age").alias("with_age"),
        F.avg("age").alias("avg_age"))


def scan_member_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines member documents scanned with an inferred schema. ``age`` keeps the
    text it was written with; ``city`` and ``name`` take only JSON strings. Lines that are
    not JSON objects stay visible in ``_corrupt_record``."""
    df = json_lines_inferred(spark, path, raw_col="_raw")
    if "age" not in df.columns:
        df = df.withColumn("age", F.lit(None))
    texts = parse_json_fields("_raw", "city STRING, name STRING")
    return df.select("_corrupt_record", F.col("age").cast("string"), texts.alias("_texts")).select(
        "_corrupt_record", "age", "_texts.city", "_texts.name")
