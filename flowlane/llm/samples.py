"""Repeatable choices of rows by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold_of(doc_id: str | Column) -> Column:
    """The fold (0 to 4) of a document: the CRC-32 of its id as text, modulo 5."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id,
                              F.lit(0)).cast("string").cast("binary")) % FOLDS


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all, if it has fewer.

    The number of rows chosen varies by a few square roots of ``rows``, so the sample
    has a size that does not depend on the table's.
    """
    share = rows / max(1, df.count())
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
