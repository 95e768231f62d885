"""Quality rules: counts that mark broken texts, and how far a text's n-grams resemble
trusted text.

Two multinomials over hashed byte n-grams are counted: one over trusted documents, one
over the whole corpus. A text's score is the mean log-likelihood ratio of its n-grams,
so its length does not matter; texts under a fixed score are dropped.

Null and empty texts have no words, fail the rules and score 0. Repeated rows are judged
each; further columns pass through, except those named like a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns, map_batches, text_bytes, text_slices
from flowlane.llm.hashing import byte_grams
from flowlane.llm.textstats import text_statistics

GRAM_BYTES = 4
BUCKETS = 1 << 14
# Clean text of any kind in the corpus scores near 0; a lower mean is far from all of it.
LEAST_SCORE = -0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def gram_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How often each n-gram bucket stands in all texts.

    Each task sends one row per bucket, so what meets is as large for any corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, _ = byte_grams(*text_bytes(part.column(0)), GRAM_BYTES, BUCKETS)
                total += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = (df.select(F.col(text).alias("text")).transform(map_batches, run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in trusted text over its share in the corpus."""
    shares = [(counts + 1) / (counts.sum() + BUCKETS) for counts in (trusted, corpus)]
    return np.log(shares[0] / shares[1])


def judge_texts(df: DataFrame, ratios: np.ndarray, text: str = "text",
                least_score: float = LEAST_SCORE) -> DataFrame:
    """Add the counts, ``base_failed``, ``target_score`` and ``kept``."""

    def judge(texts: pa.Array) -> list[pa.Array]:
        found = text_statistics(texts)
        grams, first = byte_grams(*text_bytes(texts), GRAM_BYTES, BUCKETS)
        sums = np.concatenate(([0.0], np.cumsum(ratios[grams])))[first]
        score = np.diff(sums) / np.maximum(1, np.diff(first))
        words = found["n_words"]
        failed = (words < 20) | (100 * found["n_repeat_words"] > 30 * words)
        return [pa.array(found[name], pa.int64()) for name in COUNTS] + [
            pa.array(failed), pa.array(score), pa.array(~failed & (score >= least_score))]

    schema = ", ".join(f"{name} long" for name in COUNTS)
    return add_text_columns(df, text, f"{schema}, base_failed boolean, target_score double, "
                                      "kept boolean", lambda: judge)
