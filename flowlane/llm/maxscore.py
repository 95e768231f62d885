"""Exact top-k search by inner product, with MaxScore.

A vector component is a term and its value the term's weight. Vectors are packed into
shards, and each shard keeps a posting list per term. For every query, terms are ordered by
the most they can add to a score in the shard. The last ones, which together cannot lift a
vector from the shard's floor over the k-th best score so far, are non-essential: only the
others' postings are traversed in full, and the rest are looked up for vectors that can
still compete. Shards are merged by a final ranking.

Vectors that are null or hold null or non-finite components take no part; missing
components count as 0. Equal scores go to the smaller id. A query's own id is never a
candidate. Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches

K = 10
SCALE = 1024
SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
PROBED_TERMS = 8
EXACT_IN_DOUBLE = 1 << 53


def integer_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``: components times ``scale``, rounded down."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def packed(df: DataFrame, group: str, groups: int, ids: str, vectors: str) -> DataFrame:
    """Rows gathered into ``groups`` groups of about equal size by a hash of their id."""
    rows = df.withColumn(group, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy(
        group).agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
    return rows.select(group, F.col("rows.id").alias(ids), F.col("rows.v").alias(vectors))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def search_shard(query: np.ndarray, own: int, postings: np.ndarray, ids: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a shard: their places and scores.

    ``postings`` has a row per term; ``low`` and ``high`` are each term's extreme weights.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    query, postings = query[order], postings[order]
    others = np.flatnonzero(ids != own)
    if len(others) <= k:
        return others, query @ postings[:, others]
    # What the terms from each place on can add: at most, and at least.
    most = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    least = np.append(np.cumsum(least[order][::-1])[::-1], 0)
    bar = np.partition(query @ postings[:, others[:4 * k]], -k)[-k]
    # A vector at the floor of all essential terms stays under the bar whatever the rest adds.
    done = max(1, int(np.argmax(least[0] - least + most < bar)))
    alive, score = others, (query[:done] @ postings[:done])[others]
    while True:
        if len(alive) > k:
            bar = max(bar, np.partition(score, -k)[-k] + least[done])
        competitive = score + most[done] >= bar
        alive, score = alive[competitive], score[competitive]
        if done == len(query):
            break
        probed = slice(done, done + PROBED_TERMS)
        score = score + query[probed] @ postings[probed, alive]
        done = min(len(query), done + PROBED_TERMS)
    best = np.lexsort((ids[alive], -score))[:k]
    return alive[best], score[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best vectors for each query.

    Both tables have ``id`` and ``v`` (see ``integer_vectors``). Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``. Every query meets every shard, in blocks. Tasks
    fetch the blocks that they need, so queries are neither copied for each shard nor
    gathered on Spark's driver.
    """
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    asked = packed(queries, "block", blocks, "query_ids", "query_vectors").hint("shuffle_replicate_nl")
    work = packed(vectors, "shard", shards, "ids", "vectors").crossJoin(asked).select(
        "ids", "vectors", "query_ids", "query_vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors, query_ids, asked = (c[i].values for c in batch.columns)
                ids, query_ids = ids.to_numpy(), query_ids.to_numpy()
                both = matrix(pa.concat_arrays([vectors, asked]))
                largest = int(np.abs(both).max(initial=0))
                if largest ** 2 * both.shape[1] < EXACT_IN_DOUBLE:
                    both = both.astype(np.float64)  # exact, and much faster to multiply
                postings = np.ascontiguousarray(both[:len(ids)].T)
                low, high = postings.min(axis=1), postings.max(axis=1)
                found = [search_shard(q, own, postings, ids, low, high, k)
                         for own, q in zip(query_ids, both[len(ids):])]
                places = np.concatenate([p for p, _ in found]).astype(int)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(p) for p, _ in found])), pa.array(ids[places]),
                    pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                    ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (work.transform(map_batches, search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
