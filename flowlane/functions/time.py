"""Time columns: epoch-aligned buckets, strict date parsing and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, the only month spellings a "MMM d yyyy" date may use.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_MONTH_NAME_DATE = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2} [0-9]{4}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Largest epoch milliseconds whose microseconds still fit a BIGINT.
_MAX_EPOCH_MILLIS = 9223372036854775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the timestamp.

    Computed on epoch microseconds, so buckets are UTC-aligned whatever the
    session time zone is.
    """
    micros = F.unix_micros(_col(c))
    step = F.lit(int(seconds * 1_000_000))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def window_bounds(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` from a ``window()`` struct column."""
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]


def month_name_date(c: Column | str) -> Column:
    """A date written exactly as "Mar 3 2004"; NULL for any other text or for an
    impossible date such as "Feb 30 2004"."""
    text = _col(c)
    return F.when(text.rlike(_MONTH_NAME_DATE), F.try_to_date(text, "MMM d yyyy"))


def iso_date(c: Column | str) -> Column:
    """A real calendar date written as yyyy-MM-dd, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds (BIGINT) to TIMESTAMP; NULL when out of range."""
    millis = _col(c)
    return F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
                  F.timestamp_millis(millis))


def completed_years(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``birth`` to ``as_of``, counted the calendar way.

    Uses (yyyyMMdd(as_of) - yyyyMMdd(birth)) div 10000, so someone born on
    29 February turns a year older on 1 March in common years.
    """
    def as_number(d: Column) -> Column:
        return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    # Division then a cast truncates toward zero, as SQL's div does.
    return ((as_number(_col(as_of)) - as_number(_col(birth))) / 10000).cast("int")
