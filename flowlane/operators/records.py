"""Parsing raw records (delimited lines, JSON text, Kafka rows) into typed columns.

Every parser is a set of column expressions: no Python runs per row, bad input
gives NULL or an ``is_valid`` flag instead of failing the job, and callers choose
whether to drop, keep or set aside the bad rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from flowlane.functions.time import epoch_millis_to_timestamp, iso_date, month_name_date

# The nine fields of a car listing, in their stored order.
CAR_SCHEMA = ("Name STRING, Miles_per_Gallon DOUBLE, Cylinders BIGINT, Displacement DOUBLE, "
              "Horsepower BIGINT, Weight_in_lbs BIGINT, Acceleration DOUBLE, Year STRING, "
              "Origin STRING")
CAR_FIELDS = ["Name", "Miles_per_Gallon", "Cylinders", "Displacement", "Horsepower",
              "Weight_in_lbs", "Acceleration", "Year", "Origin"]

# The eight colon-separated fields of a person record, in order.
PERSON_FIELDS = ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn",
                 "salary"]

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column) -> Column:
    """An integer written with digits and an optional sign, fitting INT; else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def plain_double(text: Column) -> Column:
    """A plain decimal number without spaces or exponent; else NULL."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one whole JSON object (not truncated, not an array or a
    scalar, nothing beside it, and quoted with double quotes)."""
    t = _col(text)
    # Spark's JSON functions stop after the first value, so the text must also be the
    # only element of an array and the only field of an object.
    alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"x":'), t, F.lit("}")))) == 1)
    single_quoted = F.regexp_replace(t, _JSON_STRING, "").contains("'")
    return F.coalesce(F.json_object_keys(t).isNotNull() & alone & ~single_quoted, F.lit(False))


def quote_json_numbers(text: Column | str) -> Column:
    """Valid JSON text with its numbers as strings, so that a parser keeps every digit as
    written (``1.50``). Digits inside strings stay as they are."""
    between = rf'(?:[^"0-9-]++|{_JSON_STRING})*+'
    return F.regexp_replace(_col(text), rf"\G({between})(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def _read_schema(target: StructType) -> StructType:
    # String fields are read as VARIANT first, so their JSON type can be checked.
    return StructType([StructField(f.name, VariantType() if isinstance(f.dataType, StringType)
                                   else f.dataType, f.nullable) for f in target.fields])


def _typed_fields(parsed: Column, whole: Column, target: StructType) -> list[Column]:
    fields = []
    for f in target.fields:
        value = parsed[f.name]
        if isinstance(f.dataType, StringType):
            value = F.when(F.schema_of_variant(value) == "STRING",
                           F.variant_get(value, "$", "string"))
        fields.append(F.when(whole, value).cast(f.dataType).alias(f.name))
    return fields


def _as_struct_type(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def parse_json_fields(text: Column | str, schema: str | StructType) -> Column:
    """JSON text to a struct of ``schema``'s fields.

    Field names are case-sensitive and other fields are ignored; a field missing,
    JSON null or of the wrong type is NULL on its own (a string field takes only a
    JSON string, not the text of a number or object), and text that is not one
    whole JSON object gives a struct of NULLs. For whole tables use ``json_fields``,
    which parses each text for its fields only once.
    """
    t = _col(text)
    target = _as_struct_type(schema)
    return F.struct(*_typed_fields(F.from_json(t, _read_schema(target), _JSON_OPTIONS), is_json_object(t),
                                   target))


def json_fields(df: DataFrame, text: Column | str, schema: str | StructType,
                keep: Sequence[str] = (), valid_col: str | None = None) -> DataFrame:
    """``keep`` plus ``schema``'s fields parsed from JSON text, with the rules of
    ``parse_json_fields``, and ``valid_col`` (when named): whether the text is one
    whole JSON object. The fields are parsed once, in a projection of its own, and
    the typed fields are read from that parse; the object check reads the text
    separately."""
    t = _col(text)
    target = _as_struct_type(schema)
    staged = df.select(*keep, F.from_json(t, _read_schema(target), _JSON_OPTIONS).alias("_json"),
                       is_json_object(t).alias("_whole"))
    valid = [F.col("_whole").alias(valid_col)] if valid_col else []
    return staged.select(*keep, *valid,
                         *_typed_fields(F.col("_json"), F.col("_whole"), target))


def handle_invalid(df: DataFrame, valid_col: str, on_error: str = "drop",
                   fields: Sequence[str] = (), message: str = "invalid record") -> DataFrame:
    """Apply a bad-record policy to parsed rows flagged by ``valid_col``.

    ``drop`` keeps only valid rows; ``null`` keeps every row but sets ``fields`` to
    NULL on invalid ones; ``fail`` stops the job at the first invalid row (raised in
    the JVM, with ``message``); ``keep`` returns the rows unchanged.
    """
    valid = F.col(valid_col)
    if on_error == "drop":
        return df.where(valid)
    if on_error == "null":
        return df.select(*[F.when(valid, F.col(c)).alias(c) if c in fields else F.col(c)
                           for c in df.columns])
    if on_error == "fail":
        return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit(message))))
    if on_error == "keep":
        return df
    raise ValueError(f"unknown on_error policy: {on_error}")


# ---------------------------------------------------------------- person records

def parse_person_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split colon-separated person records into typed columns plus ``is_valid``.

    A record is valid with at least eight fields whose first (id) and eighth (salary)
    are integers fitting INT and whose sixth is a real ISO date. Extra fields are
    ignored; empty fields stay empty strings. Other columns are kept.
    """
    parts = F.split(F.col(value_col), ":", -1)
    field = {name: F.get(parts, i) for i, name in enumerate(PERSON_FIELDS)}
    typed = {
        "id": strict_int(field["id"]),
        "firstName": field["firstName"],
        "middleName": field["middleName"],
        "lastName": field["lastName"],
        "gender": field["gender"],
        "birthDate": iso_date(field["birthDate"]),
        "ssn": field["ssn"],
        "salary": strict_int(field["salary"]),
    }
    valid = ((F.size(parts) >= len(PERSON_FIELDS)) & typed["id"].isNotNull()
             & typed["salary"].isNotNull() & typed["birthDate"].isNotNull())
    return lines.select("*", *[c.alias(n) for n, c in typed.items()],
                        F.coalesce(valid, F.lit(False)).alias("is_valid"))


# ---------------------------------------------------------------- stock quotes

def parse_quote_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Comma-separated ``company,MMM d yyyy,price`` lines to typed quotes.

    Adds ``company``, ``date``, ``price`` (each parsed alone: the first field as is, a
    month-name date or NULL, a plain number or NULL), ``is_valid`` (exactly three
    fields, non-empty company, date and price both parsed) and ``is_corrupt``
    (not three fields, or a non-empty date or price that does not parse).
    """
    parts = F.split(F.col(value_col), ",", -1)
    company, date_text, price_text = (F.get(parts, i) for i in range(3))
    date = month_name_date(date_text)
    price = plain_double(price_text)
    three = F.size(parts) == 3
    valid = three & (company != "") & date.isNotNull() & price.isNotNull()
    corrupt = (~three
               | ((F.coalesce(date_text, F.lit("")) != "") & date.isNull())
               | ((F.coalesce(price_text, F.lit("")) != "") & price.isNull()))
    return lines.select("*", company.alias("company"), date.alias("date"),
                        price.alias("price"),
                        F.coalesce(valid, F.lit(False)).alias("is_valid"),
                        F.coalesce(corrupt, F.lit(False)).alias("is_corrupt"))


def number_lines(lines: DataFrame, file_col: str = "source_path",
                 block_col: str = "source_block_start", line_col: str = "line_no",
                 ) -> DataFrame:
    """Number the lines of text files exactly (1-based), without reading any file
    whole.

    ``lines`` are rows of a text source, straight from the scan, with each line's
    file and the start of its input split (see ``sources.text_files``); the source
    reads each split's lines in order and gives every line to exactly one split.
    Lines are counted per split, the counts of earlier splits of the same file are
    added up (one row per split), and each split numbers its own lines in read
    order, so no group is larger than one split. Works on tables (and on each batch
    of a stream inside ``foreachBatch``).
    """
    ordered = lines.withColumn("_read_order", F.monotonically_increasing_id())
    splits = ordered.groupBy(file_col, block_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(file_col).orderBy(block_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select(file_col, block_col,
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_split = Window.partitionBy(file_col, block_col).orderBy("_read_order")
    return (ordered.join(offsets, [file_col, block_col])
            .withColumn(line_col, (F.col("_offset") + F.row_number().over(in_split))
                        .cast("int"))
            .drop("_read_order", "_offset"))


def explode_file_lines(files: DataFrame, text_col: str = "value",
                       keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Whole-file text to one row per line with its 1-based ``line_no``.

    A final line break does not make an extra line.
    """
    text = F.regexp_replace(F.col(text_col), r"\n$", "")
    return (files.select(*keep, F.posexplode(F.split(text, "\n", -1)).alias("pos", "value"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


# ---------------------------------------------------------------- color events

def parse_epoch_events(lines: DataFrame, value_col: str = "value", trim_label: bool = False,
                       time_col: str = "created", label_col: str = "color",
                       drop_unparsed: bool = True) -> DataFrame:
    """``millis,label`` lines to (event time, label).

    The text before the first comma must be an integer (epoch milliseconds); the
    label is everything after that comma, unchanged unless ``trim_label``. Lines
    that do not parse are dropped, or kept with a NULL time if not ``drop_unparsed``.
    """
    value = F.col(value_col)
    millis = F.regexp_extract(value, r"^([+-]?[0-9]+),", 1)
    label = F.regexp_extract(value, r"^[+-]?[0-9]+,((?s).*)$", 1)
    if trim_label:
        label = F.trim(label)
    created = epoch_millis_to_timestamp(F.when(millis != "", millis.try_cast("bigint")))
    parsed = lines.select("*", created.alias(time_col),
                          F.when(created.isNotNull(), label).alias(label_col))
    return parsed.where(F.col(time_col).isNotNull()) if drop_unparsed else parsed


# ---------------------------------------------------------------- messages

def decode_messages(messages: DataFrame) -> DataFrame:
    """Kafka rows with ``key`` and ``value`` decoded from UTF-8 bytes to text."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def parse_car_values(messages: DataFrame, schema: str | StructType = CAR_SCHEMA,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Car messages: the value (UTF-8 JSON) parsed against the car fields."""
    return json_fields(messages, F.col("value").cast("string"), schema, keep)


def keyed_by_upper(df: DataFrame, key_source: str, value_source: str) -> DataFrame:
    """Messages keyed by the upper-cased text of ``key_source`` (Unicode rules, no
    locale), carrying ``value_source`` unchanged."""
    return df.select(F.upper(F.col(key_source)).alias("key"),
                     F.col(value_source).alias("value"))


def keyed_json(df: DataFrame, key_source: str, fields: Sequence[str]) -> DataFrame:
    """Messages keyed by ``key_source`` with a compact JSON value of ``fields`` in
    order; NULL fields are left out of the JSON."""
    return df.select(F.col(key_source).alias("key"),
                     F.to_json(F.struct(*fields)).alias("value"))


def load_json_fields(df: DataFrame, value: str, schema: str | StructType) -> DataFrame:
    """Add ``schema``'s fields from JSON in the binary column ``value``, and why it cannot
    be loaded: ``reason`` is ``not_json`` if it is not one whole JSON object in UTF-8,
    ``wrong_type`` if a field has another type, else NULL.

    Whole-number fields take numbers without fraction or exponent that fit them, other
    number fields any number, and all fields may be missing or JSON null. Fields of rows with
    a reason are NULL. Field names are case-sensitive; further fields are ignored.
    """
    target = _as_struct_type(schema)
    text = F.when(F.is_valid_utf8(F.col(value).cast("string")), F.col(value).cast("string"))
    raw = StructType([StructField(f.name, VariantType()) for f in target.fields])
    read = df.select("*", F.from_json(text, raw, _JSON_OPTIONS).alias("_json"),
                     is_json_object(text).alias("_whole"))
    right = F.lit(True)
    for field in target.fields:
        found = F.schema_of_variant(F.col("_json")[field.name])
        if isinstance(field.dataType, StringType):
            fits = found == "STRING"
        elif isinstance(field.dataType, LongType):
            fits = found == "BIGINT"
        else:
            fits = found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
        right = right & F.coalesce(fits | (found == "VOID"), F.lit(True))
    reason = F.when(~F.col("_whole"), "not_json").when(~right, "wrong_type")
    judged = read.withColumn("reason", reason)
    fields = [F.when(F.col("reason").isNull(), F.try_variant_get(F.col("_json")[f.name], "$", f.dataType.simpleString()))
              .alias(f.name) for f in target.fields]
    return judged.select(*df.columns, *fields, "reason")
