"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent n-grams (one to three bytes of
lower-cased letters with word edges, hashed to buckets). A document gets the language
whose profile is nearest by out-of-place distance: the sum, over the document's own most
frequent n-grams, of how far apart the two ranks are. Ties go to the smaller bucket and to
the language that sorts first.

Null texts and texts without a letter are ``und`` with score 0, as is every text when
there is nothing to learn from. Further columns pass through, except those named like a
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns, map_batches, text_bytes, text_slices
from flowlane.llm.hashing import byte_grams

BUCKETS = 1 << 13
PROFILE_GRAMS = 300
DOCUMENTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
# a-z and all bytes of non-ASCII characters keep their value; the rest marks a word's edge.
LETTERS = np.where((np.arange(256) >= 0x80) | np.isin(np.arange(256), range(97, 123)),
                   np.arange(256), 0).astype(np.uint8)


def gram_totals(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, how often each bucket's n-grams occur."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = LETTERS[data]
    keep = (letters > 0) | np.concatenate(([True], letters[:-1] > 0))[:len(letters)]
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    grams = [byte_grams(letters[keep], offsets, size, BUCKETS) for size in (1, 2, 3)]
    for i in range(len(texts)):
        yield np.bincount(np.concatenate([g[f[i]:f[i + 1]] for g, f in grams]),
                          minlength=BUCKETS)


def top_grams(totals: np.ndarray) -> np.ndarray:
    """The most frequent buckets in order, the smaller first among equals."""
    found = np.flatnonzero(totals)
    return found[np.argsort(-totals[found], kind="stable")][:PROFILE_GRAMS]


def learn_profiles(df: DataFrame, text: str = "text", lang: str = "lang",
                   key: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE
                   ) -> dict[str, list[int]]:
    """Each language's buckets by rank, from about ``per_language`` documents of each.

    The documents are chosen by a hash of ``key``. The profiles are as small for any corpus.
    """
    known = df.where(F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    limits = {row.lang: row.share for row in shares.collect()}
    if not limits:
        return {}
    share = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                for name, found in zip(part.column(0).to_pylist(), gram_totals(part.column(1))):
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                ["lang", "bucket", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")
    ranked = (chosen.select("lang", "text").transform(map_batches, run, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= PROFILE_GRAMS))
    profiles: dict[str, list[int]] = {name: [] for name in sorted(limits)}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles[row.lang].append(row.bucket)
    return {name: grams for name, grams in profiles.items() if grams}


def identify_languages(df: DataFrame, profiles: dict[str, list[int]],
                       text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: 1 less the distance as a share of the largest one."""
    names = list(profiles)
    ranks = np.full((max(1, len(names)), BUCKETS), 2 * PROFILE_GRAMS)
    for i, grams in enumerate(profiles.values()):
        ranks[i, grams] = np.arange(len(grams))

    def identify(texts: pa.Array) -> list[pa.Array]:
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        langs, scores = [], []
        for known, totals in zip(has_letter, gram_totals(texts)):
            own = top_grams(totals)
            if not (known and names and len(own)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            apart = np.minimum(np.abs(ranks[:, own] - np.arange(len(own))), PROFILE_GRAMS)
            distance = apart.sum(axis=1)
            best = int(distance.argmin())
            langs.append(names[best])
            scores.append(1 - float(distance[best]) / (PROFILE_GRAMS * len(own)))
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return add_text_columns(df, text, "lang_pred string, score double", lambda: identify)
