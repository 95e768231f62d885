"""Aggregate builders for running (whole-stream) and per-batch results.

On a stream these run as stateful aggregations (complete or update mode); on a
table, or inside ``foreachBatch``, they aggregate one batch. All use Spark's
partial-then-final aggregation, so hot keys are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregate = Callable[[Column], Column]


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def aggregate_column(df: DataFrame, column: Column | str, fn: Aggregate, name: str,
                     ) -> DataFrame:
    """One row: any aggregate ``fn`` (e.g. ``F.sum``, ``F.stddev_samp``) of a column."""
    value = F.col(column) if isinstance(column, str) else column
    return df.agg(fn(value).alias(name))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key(df: DataFrame, keys: Sequence[str | Column], value: Column | str,
                  reducer: Aggregate, name: str) -> DataFrame:
    """Combine ``value`` per key with an associative reducer given as an aggregate
    (``F.sum``, ``F.max``, ``F.min``, ...)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(reducer(v).alias(name))
