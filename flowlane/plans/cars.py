"""Car-listing stream jobs: filters, running aggregates, keyed stores, publishing.

A car listing has nine fields (``CAR_FIELDS``); the stored stream also carries its
arrival time ``received``. Origins and names are compared as exact text, and a NULL
origin is a group of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators.aggregates import aggregate_column, count_by
from flowlane.operators.joins import interval_left_join
from flowlane.operators.records import CAR_SCHEMA, CAR_FIELDS, keyed_by_upper, keyed_json, load_json_fields, parse_car_values
from flowlane.operators.transforms import above
from flowlane.operators.windows import with_neighbour
from flowlane.plans.common import DAY, HOUR, job_paths
from flowlane.plans.messages import topic_messages
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming import sinks
from flowlane.streaming.sinks import (
    BatchAppendTable,
    KeyedTable,
    ParameterLogConnection,
    RowWriter,
    VersionedResult,
    append_to_table,
    publish_messages,
    recompute_changed_keys,
    replace_table_each_batch,
    ship_by_value,
    write_each_batch,
)
from flowlane.streaming.runner import run_stream

POWER_THRESHOLD = 140


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "cars"), schema=schemas.CARS)


def powerful(horsepower: Column, threshold: int = POWER_THRESHOLD) -> Column:
    """Horsepower above ``threshold``, a missing value counting as zero."""
    return above(horsepower, threshold, missing_as=0)


def _complete(spark: SparkSession, job: str, result: DataFrame, output: str | None,
              ) -> DataFrame:
    paths = job_paths(spark, job, output)
    replace_table_each_batch(result, paths.result, paths.checkpoint)
    return VersionedResult(spark, paths.result).read()


# Cars above 140 horsepower, NULL as zero (DuckDB, over table cars).
POWERFUL_CARS_SQL = """
SELECT Name, Miles_per_Gallon, Cylinders, Displacement, Horsepower, Weight_in_lbs,
       Acceleration, Year, Origin
FROM cars WHERE coalesce(Horsepower, 0) > 140
"""


def powerful_cars(spark: SparkSession, data_dir: str, threshold: int = POWER_THRESHOLD,
                  output: str | None = None) -> DataFrame:
    """Cars of the stream whose horsepower exceeds ``threshold`` (NULL as zero)."""
    paths = job_paths(spark, "powerful_cars", output)
    kept = _cars(spark, data_dir).where(powerful(F.col("Horsepower"), threshold)).select(
        *CAR_FIELDS)
    append_to_table(kept, paths.result, paths.checkpoint)
    return spark.read.parquet(paths.result)


AVERAGE_HORSEPOWER_SQL = "SELECT avg(Horsepower) AS avg_horsepower FROM cars"


def average_horsepower(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Running mean horsepower; NULLs are skipped."""
    result = aggregate_column(_cars(spark, data_dir), "Horsepower", F.avg, "avg_horsepower")
    return _complete(spark, "average_horsepower", result, output)


CARS_PER_ORIGIN_SQL = "SELECT Origin, count(*) AS count FROM cars GROUP BY Origin"


def cars_per_origin(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running count of cars per origin."""
    return _complete(spark, "cars_per_origin", count_by(_cars(spark, data_dir), ["Origin"]),
                     output)


HORSEPOWER_BY_ORIGIN_SQL = """
SELECT Origin, count(*) AS cars,
       count(*) FILTER (WHERE coalesce(Horsepower, 0) > 140) AS powerful,
       avg(Horsepower) AS avg_horsepower
FROM cars GROUP BY Origin
"""


def average_horsepower_by_origin(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Running cars, powerful cars and mean horsepower per origin."""
    result = _cars(spark, data_dir).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count(F.when(powerful(F.col("Horsepower")), 1)).alias("powerful"),
        F.avg("Horsepower").alias("avg_horsepower"))
    return _complete(spark, "average_horsepower_by_origin", result, output)


CAR_NAME_COUNTS_SQL = "SELECT Name, count(*) AS count FROM cars GROUP BY Name"


def car_name_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running count of listings per exact car name."""
    return _complete(spark, "car_name_counts", count_by(_cars(spark, data_dir), ["Name"]),
                     output)


# ------------------------------------------------------------- delivery

def cars_jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None,
                     table: str = "cars", properties: dict[str, str] | None = None,
                     connect: Callable[[], Any] | None = None,
                     output: str | None = None) -> DataFrame:
    """Append every batch of cars, tagged with its batch id, to a database table
    (created by the first append). A replayed batch replaces its own rows. ``url`` and
    ``connect`` name the database (see ``BatchAppendTable``); without them the table is a
    Parquet folder."""
    paths = job_paths(spark, "cars_jdbc_append", output)
    target = BatchAppendTable(spark, table if url else paths.result, url, properties,
                              connect)
    target.run(_cars(spark, data_dir).select(*CAR_FIELDS), paths.checkpoint)
    return target.read().select(*CAR_FIELDS, F.col("batch_id").cast("bigint"))


def _latest_rank() -> list[Column]:
    # Newest write wins; on equal write times the largest non-NULL horsepower does.
    return [F.col("write_time"), F.col("Horsepower").isNotNull(), F.col("Horsepower")]


def latest_per_name(batch: DataFrame) -> DataFrame:
    """Reduce a batch to the row each name's store entry ends with."""
    ranked = F.struct(*_latest_rank())
    return (batch.groupBy("Name")
            .agg(F.max_by(F.struct("Horsepower", "write_time"), ranked).alias("_w"))
            .select("Name", "_w.Horsepower", "_w.write_time"))


# Final horsepower per name in a last-write-wins store (DuckDB, over table cars).
LATEST_HORSEPOWER_SQL = """
SELECT Name, arg_max_null(Horsepower, (epoch_us(received), Horsepower IS NOT NULL,
                                       coalesce(Horsepower, -9223372036854775808))) AS Horsepower
FROM cars GROUP BY Name
"""


def cars_keyed_upsert(spark: SparkSession, data_dir: str, store_format: str | None = None,
                      store_options: dict[str, str] | None = None,
                      output: str | None = None) -> DataFrame:
    """Write each batch's name and horsepower to a store keyed by name.

    Each batch is first reduced to one row per name (its latest), so the store sees
    one write per key per batch. With ``store_format`` (e.g. the Cassandra
    connector) rows are appended there, where an insert replaces the key's row;
    otherwise a keyed Parquet table resolves writes by their time.
    """
    paths = job_paths(spark, "cars_keyed_upsert", output)
    stream = _cars(spark, data_dir).select(
        "Name", "Horsepower", F.unix_micros("received").alias("write_time"))
    table = KeyedTable(spark, paths.result, ["Name"], order=_latest_rank())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_name(batch)
        if store_format:
            (latest.select("Name", "Horsepower").write.format(store_format)
             .options(**(store_options or {})).mode("append").save())
        else:
            table.write(latest, batch_id)

    write_each_batch(stream, paths.checkpoint, upsert)
    if store_format:
        return spark.read.format(store_format).options(**(store_options or {})).load()
    return table.read().select("Name", "Horsepower")


def cars_row_writer_upsert(spark: SparkSession, data_dir: str, connect=None,
                           output: str | None = None) -> DataFrame:
    """The keyed write issued row by row from executors.

    Each partition's writer opens a connection, runs one parameterised upsert per
    row (with the arrival time as the write time, so the store keeps the newest),
    and closes it. ``connect(partition_id, epoch_id)`` makes the connection; the
    default records the bound parameters in a log folder that is read back and
    resolved per name.
    """
    paths = job_paths(spark, "cars_row_writer_upsert", output)
    columns = ["Name", "Horsepower", "write_time"]
    log = paths.side("store")
    statement = "INSERT INTO cars (Name, Horsepower) VALUES (?, ?) USING TIMESTAMP ?"
    connect = connect or (lambda p, e: ParameterLogConnection(log, columns, p, e))
    stream = _cars(spark, data_dir).select(
        "Name", "Horsepower", F.unix_micros("received").alias("write_time"))
    ship_by_value(sinks, sys.modules[__name__])
    run_stream(stream.writeStream.foreach(RowWriter(connect, statement, columns)),
               paths.checkpoint)
    written = spark.read.schema("Name STRING, Horsepower BIGINT, write_time BIGINT").json(log)
    return latest_per_name(written).select("Name", "Horsepower")


def kafka_publish_upper_names(spark: SparkSession, data_dir: str, topic: str = "cars_upper",
                              bootstrap_servers: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Publish each car keyed by its upper-cased name, with the name as value."""
    paths = job_paths(spark, "kafka_publish_upper_names", output)
    messages = keyed_by_upper(_cars(spark, data_dir), "Name", "Name")
    publish_messages(messages, paths.checkpoint, topic, bootstrap_servers, paths.result)
    return spark.read.parquet(paths.result)


def kafka_publish_car_json(spark: SparkSession, data_dir: str, topic: str = "cars_json",
                           fields: Sequence[str] = ("Name", "Year", "Origin"),
                           bootstrap_servers: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Publish each car keyed by name with a compact JSON value of ``fields``."""
    paths = job_paths(spark, "kafka_publish_car_json", output)
    messages = keyed_json(_cars(spark, data_dir), "Name", list(fields))
    publish_messages(messages, paths.checkpoint, topic, bootstrap_servers, paths.result)
    return spark.read.parquet(paths.result)


# ------------------------------------------------------------- car messages

# Car messages parsed field by field with JSON type checks (DuckDB, over messages).
CAR_MESSAGES_SQL = """
WITH m AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS v
  FROM messages WHERE topic = 'cars'),
t AS (
  SELECT partition, "offset", v, v IS NOT NULL AS ok,
         json_type(v, '$.Name') AS t_name, json_type(v, '$.Miles_per_Gallon') AS t_mpg,
         json_type(v, '$.Cylinders') AS t_cyl, json_type(v, '$.Displacement') AS t_disp,
         json_type(v, '$.Horsepower') AS t_hp, json_type(v, '$.Weight_in_lbs') AS t_w,
         json_type(v, '$.Acceleration') AS t_acc, json_type(v, '$.Year') AS t_year,
         json_type(v, '$.Origin') AS t_origin
  FROM m)
SELECT partition, "offset",
  CASE WHEN ok AND t_name = 'VARCHAR' THEN json_extract_string(v, '$.Name') END AS Name,
  CASE WHEN ok AND t_mpg IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Miles_per_Gallon') AS DOUBLE) END AS Miles_per_Gallon,
  CASE WHEN ok AND t_cyl IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Cylinders') AS BIGINT) END AS Cylinders,
  CASE WHEN ok AND t_disp IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Displacement') AS DOUBLE) END AS Displacement,
  CASE WHEN ok AND t_hp IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Horsepower') AS BIGINT) END AS Horsepower,
  CASE WHEN ok AND t_w IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Weight_in_lbs') AS BIGINT) END AS Weight_in_lbs,
  CASE WHEN ok AND t_acc IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.Acceleration') AS DOUBLE) END AS Acceleration,
  CASE WHEN ok AND t_year = 'VARCHAR' THEN json_extract_string(v, '$.Year') END AS Year,
  CASE WHEN ok AND t_origin = 'VARCHAR' THEN json_extract_string(v, '$.Origin') END AS Origin
FROM t
"""

CAR_JSON_NAMES_SQL = f'SELECT partition, "offset", Name FROM ({CAR_MESSAGES_SQL})'

POWERFUL_BY_ORIGIN_SQL = f"""
SELECT Origin, count(*) AS count FROM ({CAR_MESSAGES_SQL})
WHERE coalesce(Horsepower, 0) > 140 GROUP BY Origin
"""

LISTING_MESSAGE_MATCH_SQL = """
SELECT c.Name, c.received, c.Horsepower, m.partition AS msg_partition,
       m."offset" AS msg_offset, m.timestamp AS msg_timestamp
FROM cars c LEFT JOIN (
  SELECT decode(key) AS name, partition, "offset", timestamp FROM messages
  WHERE topic = 'cars') m
  ON m.name = c.Name AND m.timestamp BETWEEN c.received - INTERVAL 1 HOUR
                                         AND c.received + INTERVAL 1 HOUR
"""

UPPER_NAMES_SQL = "SELECT 'cars_upper' AS topic, upper(Name) AS key, Name AS value FROM cars"

JDBC_APPEND_SQL = """
SELECT Name, Miles_per_Gallon, Cylinders, Displacement, Horsepower, Weight_in_lbs,
       Acceleration, Year, Origin, CAST(0 AS BIGINT) AS batch_id
FROM cars
"""


def car_messages_parse(spark: SparkSession, data_dir: str, topic: str = "cars",
                       bootstrap_servers: str | None = None, trigger: dict | None = None,
                       output: str | None = None) -> DataFrame:
    """Car messages decoded into typed cars with the car table's own schema.

    Every message gives a row; a field that is missing or of the wrong type is
    NULL alone, a value that is not a JSON object makes all fields NULL.
    """
    paths = job_paths(spark, "car_messages_parse", output)
    car_schema = read_table(spark, table_path(data_dir, "cars")).select(*CAR_FIELDS).schema
    messages = topic_messages(spark, data_dir, bootstrap_servers, topics=[topic])
    append_to_table(parse_car_values(messages, car_schema), paths.result, paths.checkpoint,
                    trigger=trigger)
    return spark.read.parquet(paths.result)


def car_json_names(spark: SparkSession, data_dir: str, topic: str = "cars",
                   bootstrap_servers: str | None = None, trigger: dict | None = None,
                   output: str | None = None) -> DataFrame:
    """Car messages read as JSON text, showing only each car's name."""
    paths = job_paths(spark, "car_json_names", output)
    messages = topic_messages(spark, data_dir, bootstrap_servers, topics=[topic])
    append_to_table(parse_car_values(messages, "Name STRING"), paths.result, paths.checkpoint,
                    trigger=trigger)
    return spark.read.parquet(paths.result)


def kafka_powerful_cars_by_origin(spark: SparkSession, data_dir: str,
                                  threshold: int = POWER_THRESHOLD, topic: str = "cars",
                                  bootstrap_servers: str | None = None,
                                  output: str | None = None) -> DataFrame:
    """Running count of powerful cars per origin, from car messages."""
    messages = topic_messages(spark, data_dir, bootstrap_servers, topics=[topic])
    cars = parse_car_values(messages, keep=())
    result = count_by(cars.where(powerful(F.col("Horsepower"), threshold)), ["Origin"])
    return _complete(spark, "kafka_powerful_cars_by_origin", result, output)


def listing_message_matches(cars: DataFrame, messages: DataFrame, bound_s: int = HOUR,
                            delay: str = "10 minutes", salt_buckets: int = 1) -> DataFrame:
    """Left outer join of listings with car messages of the same name within
    ``bound_s`` of the listing's arrival, both streams watermarked by ``delay``.

    ``cars`` needs Name, received, Horsepower; ``messages`` Kafka's row schema. Names
    are skewed; slots of time spread them over the tasks, and ``salt_buckets`` can split a
    slot further (see ``interval_left_join``).
    """
    listing = cars.select("Name", "received", "Horsepower")
    msgs = (messages.where(F.col("topic") == "cars")
            .select(F.col("key").cast("string").alias("msg_name"),
                    F.col("partition").alias("msg_partition"),
                    F.col("offset").alias("msg_offset"),
                    F.col("timestamp").alias("msg_timestamp")))
    joined = interval_left_join(listing, msgs, "Name", "msg_name", "received",
                                "msg_timestamp", bound_s, delay, delay, salt_buckets)
    return joined.select("Name", "received", "Horsepower", "msg_partition", "msg_offset",
                         "msg_timestamp")


def listing_message_match_job(cars: DataFrame, messages: DataFrame, result: str,
                              checkpoint: str, bound_s: int = HOUR,
                              delay: str = "10 minutes") -> None:
    """Run ``listing_message_matches`` over two streams into a result table."""
    append_to_table(listing_message_matches(cars, messages, bound_s, delay), result,
                    checkpoint)


# Car messages that cannot be loaded (DuckDB, over table messages). DuckDB's JSON parser takes
# the numbers Infinity and NaN, which these messages do not hold.
DEAD_LETTERS_SQL = """
WITH m AS (SELECT *, decode(value) AS text, json_valid(decode(value)) AS valid
           FROM messages WHERE topic = 'cars'),
j AS (SELECT *, CASE WHEN valid THEN text::JSON END AS j FROM m)
SELECT 'cars_dead_letters' AS topic, key, value, partition AS source_partition,
       "offset" AS source_offset,
       CASE WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'not_json' ELSE 'wrong_type' END AS reason
FROM j
WHERE coalesce(json_type(j), '') <> 'OBJECT'
   OR NOT list_bool_and(list_transform(['Name', 'Year', 'Origin'], lambda f:
        coalesce(json_type(j, f), 'NULL') IN ('VARCHAR', 'NULL')))
   OR NOT list_bool_and(list_transform(['Cylinders', 'Horsepower', 'Weight_in_lbs'], lambda f:
        coalesce(json_type(j, f), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')))
   OR NOT list_bool_and(list_transform(['Miles_per_Gallon', 'Displacement', 'Acceleration'], lambda f:
        coalesce(json_type(j, f), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')))
"""


class LoadedMessages:
    """Car messages split into a typed car table and letters that cannot be loaded.

    Each batch writes both parts in one pass to a folder of its own, which a replay
    replaces. So every message is in one of them, once, also after a restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, messages: DataFrame, batch_id: int) -> None:
        loaded = load_json_fields(messages.select(
            "key", "value", F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset")), "value", CAR_SCHEMA)
        dead = F.col("reason").isNotNull()
        rows = loaded.withColumn("key", F.when(dead, F.col("key"))).withColumn(
            "value", F.when(dead, F.col("value"))).withColumn("is_dead", dead)
        rows.write.mode("overwrite").partitionBy("is_dead").parquet(f"{self.path}/batch_id={batch_id}")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            f"key BINARY, value BINARY, source_partition INT, source_offset BIGINT, {CAR_SCHEMA}, "
            "reason STRING, is_dead BOOLEAN, batch_id INT").parquet(self.path)

    def cars(self) -> DataFrame:
        """The typed car table, with each car's place in the topic."""
        return self._stored().where("not is_dead").select(*CAR_FIELDS, "source_partition", "source_offset")

    def dead_letters(self, topic: str, batch_id: int | None = None) -> DataFrame:
        """The other messages as they are sent to ``topic``; of one batch, if it is given."""
        rows = self._stored().where("is_dead")
        rows = rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)
        return rows.select(F.lit(topic).alias("topic"), "key", "value", "source_partition",
                           "source_offset", "reason")


def car_messages_dead_letters(spark: SparkSession, data_dir: str, topic: str = "cars_dead_letters",
                              source: str = "cars", bootstrap_servers: str | None = None,
                              messages: DataFrame | None = None, trigger: dict | None = None,
                              output: str | None = None) -> DataFrame:
    """Load car messages into a typed car table; send the others to ``topic`` with the reason.

    Returns the dead letters. Messages come from ``messages``, a stream with Kafka's row
    schema, or from the topic ``source``, live or stored. With ``bootstrap_servers`` dead
    letters are also published, the reason and the message's origin as headers; after a
    failure a letter may be published twice, as Kafka's sink allows. The car table is read
    with ``LoadedMessages(spark, f"{output}/result").cars()``.
    """
    paths = job_paths(spark, "car_messages_dead_letters", output)
    table = LoadedMessages(spark, paths.result)

    def load(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        if bootstrap_servers:
            headers = F.array(*(F.struct(F.lit(name).alias("key"),
                                         F.col(name).cast("string").cast("binary").alias("value"))
                                for name in ("reason", "source_partition", "source_offset")))
            (table.dead_letters(topic, batch_id).select("topic", "key", "value", headers.alias("headers"))
             .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("includeHeaders", "true").save())

    stream = messages if messages is not None else topic_messages(
        spark, data_dir, bootstrap_servers, topics=[source])
    write_each_batch(stream, paths.checkpoint, load, trigger=trigger)
    return table.dead_letters(topic)


# Every horsepower a car was listed with, and from and until when (DuckDB, over table cars).
HORSEPOWER_HISTORY_SQL = """
WITH t AS (SELECT Name, received, max(Horsepower) AS Horsepower FROM cars GROUP BY ALL),
v AS (SELECT *, row_number() OVER w = 1 OR Horsepower IS DISTINCT FROM lag(Horsepower) OVER w AS starts
      FROM t WINDOW w AS (PARTITION BY Name ORDER BY received))
SELECT Name, Horsepower, received AS valid_from,
       lead(received) OVER (PARTITION BY Name ORDER BY received) AS valid_to
FROM v WHERE starts
"""


def horsepower_versions(listings: DataFrame) -> DataFrame:
    """The periods in which each car's listed horsepower stayed the same.

    Of listings at one time the largest horsepower counts. NULL is a value like any other.
    """
    listed = listings.groupBy("Name", "received").agg(F.max("Horsepower").alias("Horsepower"))
    held = with_neighbour(listed, ["Name"], "received", F.struct("Horsepower"), "before", DAY)
    starts = held.where(F.col("before").isNull() | ~F.col("before.Horsepower").eqNullSafe(F.col("Horsepower")))
    return with_neighbour(starts, ["Name"], "received", F.col("received"), "valid_to", DAY, ahead=True).select(
        "Name", "Horsepower", F.col("received").alias("valid_from"), "valid_to")


def car_horsepower_history(spark: SparkSession, data_dir: str, cars: DataFrame | None = None,
                           trigger: dict | None = None, output: str | None = None) -> DataFrame:
    """The full history of each car's listed horsepower, with the time from and until which
    each value held; the present one has no ``valid_to``.

    ``cars`` is a live stream (default: the stored listings, as a stream). Each batch is merged
    into the stored history: the cars in it get a new history from all their listings, so one
    that arrives late splits or moves the periods around it.
    """
    paths = job_paths(spark, "car_horsepower_history", output)
    stream = _cars(spark, data_dir) if cars is None else cars
    recompute_changed_keys(stream.select("Name", "Horsepower", "received"), paths.side("listings"), paths.result,
                           paths.checkpoint, "Name", horsepower_versions, trigger)
    return VersionedResult(spark, paths.result).read()
