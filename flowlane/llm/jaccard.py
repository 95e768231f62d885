"""Near-duplicates by exact Jaccard similarity of word n-grams.

A document is the set of its distinct five-word shingles, and two documents link when their
sets' similarity reaches a threshold. No link between different sets is missed:

1. The global order of all shingles (by hash) is cut into fragments, and each document's
   set with it. A fragment counts, by itself, how often each of its shingles occurs. The
   counts of a document's shingles that others share are summed over fragments:
   a document with fewer shared shingles than the threshold asks for links with nothing.
2. Of documents that link, both hold one of the other's rarest shingles, so those shingles
   gather the remaining documents into clusters. A passage that many documents
   share is frequent and gathers nobody.
3. In a cluster, overlaps are counted for blocks of documents against blocks, again per
   fragment and summed per pair. A pair of blocks returns a spanning forest of its links,
   not every pair, so thousands of copies stay thousands of rows.

Documents with equal sets count as one from the start. Null and empty texts have no
shingles and link with nothing; texts under five words have one shingle, their whole
sequence. Rows that share an id are linked with each other's links. Sets are told apart by
64-bit hashes.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns, map_batches, text_bytes, text_slices
from flowlane.llm.components import components
from flowlane.llm.hashing import BLANKS, LOWER, mix, owners, span_hashes, spans, windows
from flowlane.llm.storage import small_enough, stored

SHINGLE_WORDS = 5
PERCENT = 80
FRAGMENT_TEXT_BYTES = 12 << 20
MOST_FRAGMENTS = 1 << 16
ROW_SHINGLES = 64
STATE_ROWS = 1_000_000
BLOCK_DOCUMENTS = 1024
MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and the text of each."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = spans(~BLANKS[data], offsets)
    words, text = span_hashes(data, starts, ends), owners(first)
    shingles, begins = windows(words, first, SHINGLE_WORDS)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i, t in enumerate(short):
        for word in words[first[t]:first[t + 1]]:
            whole[i:i + 1] = mix(whole[i:i + 1] + word)
    hashes, text = np.concatenate([shingles, whole]), np.concatenate([text[begins], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def array_of(value: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(value, dtype)


def packed(documents: np.ndarray) -> bytes:
    """Ascending document numbers as their differences, equal bytes of all side by side.

    Nearly all these bytes are 0, so a number takes about one byte once it is compressed.
    """
    steps = np.diff(documents, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(value: bytes) -> np.ndarray:
    steps = np.frombuffer(value, np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.int64)


def slice_groups(batches: Iterable[pa.RecordBatch], shingles: int) -> Iterator[tuple]:
    """Ids, shingles and their document numbers of slices with about ``shingles`` in all."""
    ids, hashes, documents, held, n = [], [], [], 0, 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            found, text = shingle_sets(part.column(1))
            ids.append(part.column(0).to_numpy())
            hashes.append(found)
            documents.append(text + n)
            held, n = held + len(found), n + part.num_rows
            if held >= shingles:
                yield np.concatenate(ids), np.concatenate(hashes), np.concatenate(documents)
                ids, hashes, documents, held, n = [], [], [], 0, 0
    if ids:
        yield np.concatenate(ids), np.concatenate(hashes), np.concatenate(documents)


def cut_into_fragments(docs: DataFrame, fragments: int) -> DataFrame:
    """One row per slice of documents and fragment of the shingle order.

    ``tokens`` has the low halves of the shingle hashes in the fragment, ``documents`` the
    document of each, so a document takes room only where it has shingles. A slice has enough
    text for its rows to be filled, however many fragments there are. The first fragment's row
    also has the documents' ``ids``, set sizes (``totals``) and hashes of their sets (``keys``).
    """
    names = [field.split()[0] for field in FRAGMENT.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, hashes, text in slice_groups(batches, ROW_SHINGLES * fragments):
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))))
            edges = np.searchsorted(text, np.arange(len(ids) + 1))
            fragment = ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            order = np.argsort(fragment, kind="stable")
            ends = np.searchsorted(fragment[order], np.arange(fragments + 1))
            whole = (ids.astype("<i8").tobytes(), np.diff(edges).astype("<u4").tobytes(),
                     np.diff(sums[edges]).astype("<u8").tobytes())
            rows = []
            for f in range(fragments):
                own = order[ends[f]:ends[f + 1]]
                if len(own) or f == 0:
                    rows.append((number, f, packed(text[own]), hashes[own].astype("<u4").tobytes(),
                                 *(whole if f == 0 else (None,) * 3)))
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FRAGMENT_TYPES)], names)

    return docs.transform(map_batches, cut, FRAGMENT)


FRAGMENT = ("slice long, fragment int, documents binary, tokens binary, ids binary, totals binary, "
            "keys binary")
FRAGMENT_TYPES = [pa.int64(), pa.int32()] + [pa.binary()] * 5


class TokenCounts:
    """How many documents hold each token.

    Memory grows with the distinct tokens, not with how often one occurs.
    """

    def __init__(self):
        self.parts, self.waiting = [], 0

    def add(self, tokens: np.ndarray) -> None:
        self.parts.append((tokens, np.ones(len(tokens), np.uint32)))
        self.waiting += len(tokens)
        if self.waiting >= STATE_ROWS:
            self.combine()

    def combine(self) -> None:
        tokens, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        new = np.ones(len(tokens), bool)
        new[1:] = tokens[1:] != tokens[:-1]
        begins = np.flatnonzero(new)
        if len(begins):
            self.parts = [(tokens[begins], np.add.reduceat(counts[order], begins, dtype=np.uint32))]
        self.waiting = 0

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens in order, and for each a step on a logarithmic scale; 0: in one document."""
        self.combine()
        tokens, counts = self.parts[0]
        return tokens, np.where(counts > 1, np.minimum(255, 1 + 6 * np.log2(counts)), 0).astype(np.uint8)


def shared_tokens(fragments: DataFrame, parts: int) -> DataFrame:
    """Keep the tokens that several documents share, each with its frequency step."""
    schema = f"{FRAGMENT}, steps binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), lambda row: row["fragment"]):
            counts, n = TokenCounts(), 0
            with tempfile.SpooledTemporaryFile(STATE_ROWS * 16) as kept:
                for row in rows:
                    pickle.dump(row, kept)
                    n += 1
                    counts.add(array_of(row["tokens"], "<u4"))
                tokens, steps = counts.frequencies()
                kept.seek(0)
                for _ in range(n):
                    row = pickle.load(kept)
                    own = array_of(row["tokens"], "<u4")
                    step = steps[np.searchsorted(tokens, own)] if len(own) else np.zeros(0, np.uint8)
                    held = step > 0
                    row |= {"tokens": own[held].tobytes(), "steps": step[held].tobytes(),
                            "documents": packed(unpacked(row["documents"])[held])}
                    if held.any() or row["ids"] is not None:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row[name]], t) for name, t in
                             zip(names, FRAGMENT_TYPES + [pa.binary()])], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return (fragments.repartition(parts, "fragment").sortWithinPartitions("fragment")
            .transform(map_batches, count, schema))


def rarest_shingles(shared: DataFrame, percent: int) -> DataFrame:
    """Per document its ``id``, set size ``n``, set ``key``, and rarest shared shingles.

    Two sets that link differ in few shingles, so of each set's rarest ones, one more than
    it may miss, at least one is common. Shingles that no other document holds come first
    and cannot be it. A document that has too many of those keeps none.
    """
    schema = "id long, n long, key long, rare array<long>"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), lambda row: row["slice"]):
            texts, hashes, steps, whole = [], [], [], None
            for row in rows:
                texts.append(unpacked(row["documents"]))
                hashes.append((np.uint64(row["fragment"]) << np.uint64(32))
                              | array_of(row["tokens"], "<u4").astype(np.uint64))
                steps.append(array_of(row["steps"], np.uint8))
                whole = whole or (row if row["ids"] is not None else None)
            text, token, step = (np.concatenate(x) for x in (texts, hashes, steps))
            n = array_of(whole["totals"], "<u4").astype(np.int64)
            may_miss = n - (percent * n + 99) // 100
            shared_of = np.bincount(text, minlength=len(n))
            quota = np.maximum(0, may_miss + 1 - (n - shared_of))
            order = np.lexsort((token, step, text))
            place = np.arange(len(order)) - np.repeat(np.cumsum(shared_of) - shared_of, shared_of)
            chosen = order[place < quota[text[order]]]
            ends = np.concatenate(([0], np.cumsum(np.minimum(quota, shared_of)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(array_of(whole["ids"], "<i8")), pa.array(n),
                pa.array(array_of(whole["keys"], "<i8")),
                pa.ListArray.from_arrays(ends, token[chosen].astype(np.int64))],
                ["id", "n", "key", "rare"])

    return shared.repartition("slice").sortWithinPartitions("slice").transform(map_batches, choose, schema)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels of rows and columns of a matrix of links; equal where a path connects them."""
    rows, columns = linked.shape
    far = rows + columns
    left, right = np.arange(rows), np.full(columns, far)
    while True:
        right_next = np.minimum(right, np.where(linked, left[:, None], far).min(axis=0, initial=far))
        left_next = np.minimum(left, np.where(linked, right_next[None], far).min(axis=1, initial=far))
        if (right_next == right).all() and (left_next == left).all():
            return left, right
        left, right = left_next, right_next


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left sets with all right sets.

    The common shingles are cut into fragments; overlaps are counted per fragment and summed.
    """
    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, of_a), (b, of_b) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(common):
        return total
    place_a, place_b = (np.minimum(np.searchsorted(common, x), len(common) - 1) for x in (a, b))
    held_a, held_b = common[place_a] == a, common[place_b] == b
    place_a, of_a, place_b, of_b = place_a[held_a], of_a[held_a], place_b[held_b], of_b[held_b]
    order_a, order_b = np.argsort(place_a, kind="stable"), np.argsort(place_b, kind="stable")
    place_a, of_a, place_b, of_b = place_a[order_a], of_a[order_a], place_b[order_b], of_b[order_b]
    for start in range(0, len(common), MATRIX_COLUMNS):
        width = min(MATRIX_COLUMNS, len(common) - start)
        matrices = []
        for place, of, n in ((place_a, of_a, len(left)), (place_b, of_b, len(right))):
            own = slice(*np.searchsorted(place, (start, start + width)))
            matrices.append(np.zeros((n, width), np.float32))
            matrices[-1][of[own], place[own] - start] = 1
        total += matrices[0] @ matrices[1].T
    return total


def linked_members(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the linked members of each pair of blocks.

    ``members`` has a row per document and pair of blocks (``cluster``, ``low``, ``high``)
    that it takes part in, with its own ``block``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), group in groupby(
                rows_of(batches), lambda row: (row["cluster"], row["low"], row["high"])):
            group = list(group)
            sides = [[row for row in group if row["block"] == block] for block in (low, high)]
            if not sides[0] or not sides[1]:
                continue
            sets = [[array_of(row["shingles"], "<u8") for row in side] for side in sides]
            common = overlaps(*sets).astype(np.int64)
            sizes = [np.array([len(s) for s in side]) for side in sets]
            union = sizes[0][:, None] + sizes[1][None] - common
            left, right = forest(100 * common >= percent * union)
            ids = [np.array([row["id"] for row in side]) for side in sides]
            found = right < len(left)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[0], ids[1][found]])),
                pa.array(ids[0][np.concatenate([left, right[found]])])], ["a", "b"])

    pairs = members.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    return pairs.transform(map_batches, compare, "a long, b long").where("a <> b").distinct()


def with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its set of shingles, as packed sorted 64-bit integers."""
    def pack(texts: pa.Array) -> list[pa.Array]:
        hashes, text = shingle_sets(texts)
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        return [pa.array([hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())]

    return add_text_columns(df, "text", "shingles binary", lambda: pack).drop("text")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """Each document's component of links.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links. Documents without an id take no part and are left out.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"),
                                                     F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = min(MOST_FRAGMENTS, max(8, int(size // FRAGMENT_TEXT_BYTES) + 1))
    shared = shared_tokens(cut_into_fragments(rows, fragments), fragments)
    found = stored(rarest_shingles(shared, percent), "shingle-sets")

    # One document stands for all with the same set.
    classes = stored(found.where("n > 0").groupBy("key", "n").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("rare").alias("rare")),
        "shingle-classes")
    rare = classes.select("id", F.explode("rare").alias("token"))
    first = rare.groupBy("token").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = stored(components(rare.join(first, "token").select(F.col("id").alias("a"), "b")),
                      "shingle-clusters")

    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    members = stored(clusters.join(blocks, "root").select(
        F.col("node").alias("id"), F.col("root").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block")), "shingle-members")
    sets = with_shingles(rows.join(small_enough(members), "id"))
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "cluster", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "shingles")
    linked = components(linked_members(pairs, percent))

    joined = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").where(
        "copies > 1 or root is not null").select(
        "key", "n", F.coalesce("root", "id").alias("component"))
    return found.join(joined, ["key", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            percent: int = PERCENT) -> DataFrame:
    """Keep one document of each component, the one with the smallest id.

    Of several rows with that id one stays. Documents without an id all stay.
    """
    found = near_duplicates(docs, key, text, percent)
    ids = found.groupBy(key).agg(F.min("component_id").alias("component_id"),
                                 F.count("*").alias("n"))
    special = stored(ids.where(f"component_id <> `{key}` or n > 1"), "near-duplicates")
    once = docs.join(small_enough(special.select(key)), key, "left_anti")
    repeated = special.where(f"component_id = `{key}`").select(key)
    if not repeated.head(1):
        return once.select(docs.columns)
    return once.unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key])).select(
        docs.columns)
