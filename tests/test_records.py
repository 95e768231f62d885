import contextlib
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from flowlane.operators.records import (
    CAR_SCHEMA,
    is_json_object,
    keyed_json,
    parse_epoch_events,
    parse_json_fields,
    parse_person_lines,
    parse_quote_lines,
)
from flowlane.streaming.sinks import ParsedTable


def test_person_lines_validity(spark):
    lines = [
        "1:Ada:Mei:Lovelace:F:1990-01-31:123-45-6789:80001",   # valid
        "2:Ada::O'Neil:F:1990-01-31:123:5",                     # empty middle name
        "3:Ada:Mei:Lovelace:F:1990-01-31:123",                  # seven fields
        "4:Ada:Mei:Lovelace:F:1990-01-31:123:5:extra",          # extra field ignored
        "5:Ada:Mei:Lovelace:F:1990-01-31:123:n/a",              # salary not a number
        "6:Ada:Mei:Lovelace:F:1990-02-30:123:5",                # impossible date
        " 7:Ada:Mei:Lovelace:F:1990-01-31:123:5",               # padded id
        "8:Zoë:Mei:Ñúñez:M:1990-01-31:123:99999999999",         # salary beyond INT
        "",
    ]
    df = parse_person_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = df.select("id", "middleName", "salary", "is_valid").collect()
    assert [r.is_valid for r in rows] == [True, True, False, True, False, False, False, False,
                                          False]
    assert rows[1].middleName == "" and rows[3].salary == 5


def test_quote_line_flags(spark):
    lines = [
        ("NEXL,Oct 15 2001,376.79", True, False),
        ("symbol,date,price", False, True),        # header
        ("NEXL,2001-10-15,376.79", False, True),   # ISO date
        ("NEXL,Oct 15 2001,", False, False),       # empty price: NULL, not corrupt
        ("NEXL,Oct 15 2001,n/a", False, True),
        (" NEXL , Oct 15 2001 , 1.0", False, True),
        ("NEXL;Oct 15 2001;1.0", False, True),     # other separator
        ("NEXL,Feb 30 2001,1.0", False, True),
        (",Oct 15 2001,1.0", False, False),        # empty company: not valid
        ("A,Oct 15 2001,1.0,x", False, True),      # four fields
    ]
    df = parse_quote_lines(spark.createDataFrame([(v,) for v, _, _ in lines], "value string"))
    got = [(r.is_valid, r.is_corrupt) for r in df.collect()]
    assert got == [(v, c) for _, v, c in lines]
    header = df.collect()[1]
    assert (header.company, header.date, header.price) == ("symbol", None, None)


def test_json_fields_are_null_alone_or_all_null(spark):
    values = [
        '{"Name": "a", "Horsepower": "n/a", "Year": "1984-01-01"}',
        '{"Name": "b", "Horse',                      # truncated
        "plain text",
        '[{"Name": "c"}]',
        '{"Name": "d"} trailing',
        '{"name": "lower-case field"}',
        '{"Name": "\\u00f8lund", "Horsepower": 150}',
        '{"Name": 5, "Horsepower": 150.0, "Year": true}',   # wrong types, each NULL
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(parse_json_fields("value", CAR_SCHEMA).alias("c")).select("c.*").collect()
    assert [(r.Name, r.Horsepower, r.Year) for r in rows] == [
        ("a", None, "1984-01-01"), (None, None, None), (None, None, None), (None, None, None),
        (None, None, None), (None, None, None), ("ølund", 150, None), (None, None, None)]
    assert [r[0] for r in df.select(is_json_object("value")).collect()] == [
        True, False, False, False, False, True, True, True]


def test_keyed_json_omits_null_fields_and_keeps_text(spark):
    df = spark.createDataFrame([("ølund gt", "1984-01-01", None), ("d'arbo", None, "USA")],
                               "Name string, Year string, Origin string")
    got = keyed_json(df, "Name", ["Name", "Year", "Origin"]).collect()
    assert got[0].value == '{"Name":"ølund gt","Year":"1984-01-01"}'
    assert json.loads(got[1].value) == {"Name": "d'arbo", "Origin": "USA"}


def test_epoch_events_keep_the_text_after_the_comma(spark):
    values = ["7000, blue", "8000,green", "x, red", "9000", "10000,", "11000, Blue, dark",
              " 12000, red"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = parse_epoch_events(df).select("created", "color").collect()
    base = dt.datetime(1970, 1, 1)
    assert [(r.created, r.color) for r in rows] == [
        (base + dt.timedelta(seconds=7), " blue"), (base + dt.timedelta(seconds=8), "green"),
        (base + dt.timedelta(seconds=10), ""), (base + dt.timedelta(seconds=11), " Blue, dark")]
    trimmed = parse_epoch_events(df, trim_label=True).select("color").collect()
    assert trimmed[0].color == "blue"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parsers_stay_in_the_jvm(spark, data_root):
    people = parse_person_lines(spark.read.parquet(f"{data_root}/sf0.001/people_lines.parquet"))
    quotes = parse_quote_lines(spark.read.parquet(f"{data_root}/sf0.001/stock_lines.parquet"))
    plan = (plan_text(people.select("id", "birthDate", "is_valid"))
            + plan_text(quotes.select("company", F.col("price"), "is_valid")))
    assert "EvalPython" not in plan and "codegen id" in plan


def test_bad_record_policies(spark):
    import pytest

    from flowlane.operators.records import handle_invalid

    lines = ["1:Ada:Mei:Lovelace:F:1990-01-31:123:5", "broken"]
    df = parse_person_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert handle_invalid(df, "is_valid", "drop").count() == 1
    nulled = handle_invalid(df, "is_valid", "null", fields=["id"]).select("id").collect()
    assert [r.id for r in nulled] == [1, None]
    assert handle_invalid(df, "is_valid", "keep").count() == 2
    with pytest.raises(Exception, match="bad person line"):
        handle_invalid(df, "is_valid", "fail", message="bad person line").collect()


def test_decoded_messages_keep_null_keys_and_text(spark):
    from flowlane.operators.records import decode_messages

    ts = dt.datetime(2026, 3, 2)
    rows = [(None, "smörgåsbord naïve".encode(), "lines", 0, 7, ts, 0),
            ("d'arbo".encode(), b'{"Name": "d\'arbo"}', "cars", 1, 3, ts, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    got = [(r.key, r.value) for r in decode_messages(df).collect()]
    assert got == [(None, "smörgåsbord naïve"), ("d'arbo", '{"Name": "d\'arbo"}')]


def test_invalid_lines_are_stored_beside_the_valid_rows(spark, tmp_path):
    parsed = spark.createDataFrame(
        [(1, "1:a", True), (None, "broken", False), (2, "2:b", True)],
        "id int, value string, is_valid boolean")
    table = ParsedTable(parsed, str(tmp_path / "parsed"), ["id"])
    for batch_id in (0, 0, 1):
        table.write(parsed, batch_id)
    table.write(parsed.where("false"), 2)
    assert sorted(r.id for r in table.read().collect()) == [1, 1, 2, 2]
    assert [tuple(r) for r in table.read_invalid().collect()] == [(None, "broken")] * 2
