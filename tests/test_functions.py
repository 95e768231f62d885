import datetime as dt

from pyspark.sql import functions as F

from flowlane.functions import (
    completed_years,
    iso_date,
    month_name_date,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_completed_years_counts_leap_birthdays_the_calendar_way(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
                                (dt.date(1990, 6, 15), dt.date(2026, 3, 2))], "b date, a date")
    assert [r[0] for r in df.select(completed_years("b", "a")).collect()] == [20, 21, 35]


def test_month_name_dates_must_be_exact_and_real(spark):
    values = ["Mar 3 2004", "Feb 30 2004", "MAR 3 2004", " Mar 3 2004", "2004-03-03",
              "Mar 3 04", "Dec 31 1999"]
    assert one_column(spark, values, month_name_date) == [
        dt.date(2004, 3, 3), None, None, None, None, None, dt.date(1999, 12, 31)]


def test_iso_dates_must_be_real(spark):
    values = ["2021-02-28", "2021-02-30", "2021-2-3", " 2021-02-28", "2020-02-29"]
    assert one_column(spark, values, iso_date) == [
        dt.date(2021, 2, 28), None, None, None, dt.date(2020, 2, 29)]
