"""Row-level operators: filters with thresholds, token and word rows, stacking
columns into rows, and ordered first-n. Each keeps other columns unchanged and
works on tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlane.functions.text import split_tokens, words


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_short(df: DataFrame, column: str, max_len: int) -> DataFrame:
    """Rows whose text has at most ``max_len`` characters (code points)."""
    return df.where(F.length(column) <= max_len)


def above(column: Column | str, threshold: float, missing_as: float | None = None) -> Column:
    """``column > threshold``; with ``missing_as`` a NULL counts as that value,
    otherwise a NULL never passes."""
    value = _col(column)
    if missing_as is not None:
        value = F.coalesce(value, F.lit(missing_as))
    return F.coalesce(value > threshold, F.lit(False))


def keep_above(df: DataFrame, column: str, threshold: float,
               missing_as: float | None = None) -> DataFrame:
    """Rows whose ``column`` exceeds ``threshold`` (see ``above``)."""
    return df.where(above(column, threshold, missing_as))


def word_rows(df: DataFrame, column: str = "value", keep: Sequence[str] = (),
              word_col: str = "word") -> DataFrame:
    """One row per non-empty word (piece between single spaces) of ``column``."""
    return df.select(*keep, F.explode(words(column)).alias(word_col))


def token_rows(df: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``column`` with its 0-based ``position``; empty tokens
    are kept and trailing empty tokens dropped (see ``split_tokens``)."""
    return (df.select(*keep, F.posexplode(split_tokens(column)).alias("position", "word"))
            .select(*keep, F.col("position").cast("int"), "word"))


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  position_col: str = "position", value_col: str = "name") -> DataFrame:
    """One row per listed column, in order: (``keep``, position, value). Duplicate
    values stay."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias(position_col), F.col(c).alias(value_col))
        for i, c in enumerate(columns)]))
    return (df.select(*keep, cells.alias("_cell"))
            .select(*keep, f"_cell.{position_col}", f"_cell.{value_col}"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``. Spark keeps each task's first ``n`` and
    merges those, so no task sorts the whole input."""
    return df.orderBy(*order).limit(n)
