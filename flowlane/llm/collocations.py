"""Find phrases whose words stand together more often than their parts would by chance.

Everything is counted per language. Letters A to Z are lower-cased, punctuation and line ends
cut a text into pieces, and a phrase is up to five words in a row within a piece.

1. Prefix sums of a polynomial of the words' hashes give the fingerprints of all phrases of a
   length at once. Spark adds up their counts, each with a pointer to a document that holds
   the phrase. Lengths take turns: a phrase can only be frequent if both phrases of one word
   less in it are, so others are left out where a bitmap of fixed size says so.
2. The texts that the pointers name are searched for the frequent fingerprints. Only these
   phrases ever exist as text. A second fingerprint tells phrases apart that share the first.
3. A phrase's score is the lowest, over all ways to cut it in two, of how many times more
   often it occurs than its two parts would meet by chance, in thousandths.

Null texts have no words, a null language counts as ``und``. Repeated rows and repeated ids
count each time; ids play no part. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches, text_bytes, text_slices
from flowlane.llm.filters import bitmap, passes, where_maybe_in
from flowlane.llm.hashing import LOWER, STEP, WORD_STEP, mix, owners, span_hashes, spans
from flowlane.llm.storage import stored

LONGEST = 5
LEAST_COUNT = 100
MOST_PER_LANGUAGE = 2000
UNKNOWN = "und"
BITMAP_BITS = 26
BLANKS = np.isin(np.arange(256), [0x20, 0x09])
CUTS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1 and so on, modulo 2^64."""
    return np.cumprod(np.append(np.ones(1, np.uint64), np.full(count, base, np.uint64)))


class PhraseHashes:
    """Fingerprints of the phrases of several texts, by prefix sums of a polynomial.

    The sum over the words before a place is kept for every place. A phrase is the difference
    of two of them, divided by the power that its first word has there. Odd numbers have an
    inverse among 64-bit integers, so that division is a multiplication.
    """

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        data, offsets = text_bytes(texts)
        self.data = LOWER[data]
        cuts = CUTS[self.data]
        self.starts, self.ends, first = spans(~(cuts | BLANKS[self.data]), offsets)
        words, self.text = span_hashes(self.data, self.starts, self.ends), owners(first)
        self.languages, n = languages, len(words)
        before = np.concatenate(([0], np.cumsum(cuts)))[self.starts]
        new = np.ones(n + 1, bool)
        new[1:n] = (before[1:] != before[:-1]) | (self.text[1:] != self.text[:-1])
        edges = np.flatnonzero(new)
        self.room = np.repeat(edges[1:], np.diff(edges)) - np.arange(n) if n else np.zeros(0, np.int64)
        self.polynomials = []
        for base in (int(STEP), int(WORD_STEP)):
            terms = (words if base == int(STEP) else mix(words)) * powers(base, n)[:n]
            self.polynomials.append((np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms))),
                                     powers(pow(base, -1, 1 << 64), n)))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the phrases of ``size`` words begin, and their fingerprints of 64 and of 32 bits."""
        begins = np.flatnonzero(self.room >= size)
        own = self.languages[self.text[begins]]
        first, second = (mix((sums[begins + size] - sums[begins]) * inverse[begins] + own + np.uint64(size))
                         for sums, inverse in self.polynomials)
        return begins, first, second >> np.uint64(32)

    def text_of(self, begin: int, size: int) -> str:
        """A phrase's words, joined by single spaces."""
        places = range(begin, begin + size)
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in places).decode()


def hashed_texts(docs: DataFrame) -> DataFrame:
    """``language``, its hash, ``text`` and the document's pointer, 32 bits of a hash of both.

    Where texts share a pointer, all of them are searched for its phrases.
    """
    named = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("language"), "text").where("text is not null")
    return named.select(F.shiftrightunsigned(F.xxhash64("language", "text"), 32).alias("document"),
                        F.xxhash64("language").alias("language_hash"), "language", "text")


def unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def phrase_counts(texts: DataFrame, size: int, known: np.ndarray | None) -> DataFrame:
    """Counts of all phrases of ``size`` words that may be frequent.

    ``known`` is the bitmap of frequent phrases of one word less. Each row has the phrase's
    ``mark`` and ``check`` (its fingerprints), ``n``, and a ``document`` that holds it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    names = ["mark", "check", "n", "document"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes = PhraseHashes(part.column(2), unsigned(part.column(1)))
                begins, mark, check = hashes.phrases(size)
                if shared.value is not None:
                    inner, less, _ = hashes.phrases(size - 1)
                    frequent = np.zeros(len(hashes.room) + 1, bool)
                    frequent[inner] = passes(shared.value, less)
                    may = frequent[begins] & frequent[begins + 1]
                    begins, mark, check = begins[may], mark[may], check[may]
                order = np.argsort(mark)
                mark, check = mark[order], check[order]
                new = np.ones(len(order), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (check[1:] != check[:-1])
                edges = np.flatnonzero(new)
                document = part.column(0).to_numpy()[hashes.text[begins[order]]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(mark[edges].view(np.int64)), pa.array(check[edges].view(np.int64)),
                    pa.array(np.diff(np.append(edges, len(order)))),
                    pa.array(np.minimum.reduceat(document, edges) if len(edges) else document)], names)

    rows = texts.select("document", "language_hash", "text").transform(
        map_batches, count, ", ".join(f"{name} long" for name in names))
    # The smallest pointer: so phrases share documents, and few of them are read again.
    return rows.groupBy("mark", "check").agg(F.sum("n").alias("n"), F.min("document").alias("document"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language.

    Returns ``lang``, ``phrase``, ``size`` (words) and ``n``.
    """
    texts, known, found = hashed_texts(docs), None, []
    for size in range(1, longest + 1):
        counts = phrase_counts(texts, size, known).where(F.col("n") >= least)
        found.append(stored(counts.withColumn("size", F.lit(size)), "phrase-counts"))
        known = bitmap(found[-1], F.col("mark"), BITMAP_BITS) if size < longest else None
    return stored(with_text(texts, reduce(DataFrame.union, found), longest), "phrases")


def with_text(texts: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Read the phrases behind fingerprints from the documents that these point to."""
    wanted = counts.groupBy("document").agg(F.collect_list("mark").alias("marks"))
    named = where_maybe_in(texts, "document", counts, "document").join(wanted, "document")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                hashes = PhraseHashes(row.column(2), unsigned(row.column(1)))
                marks = unsigned(row.column(3).flatten())
                rows = []
                for size in range(1, longest + 1):
                    begins, mark, check = hashes.phrases(size)
                    here = np.flatnonzero(np.isin(mark, marks))
                    _, once = np.unique(np.column_stack([mark[here], check[here]]), axis=0, return_index=True)
                    rows += [(mark[j].astype(np.int64), check[j].astype(np.int64),
                              hashes.text_of(begins[j], size)) for j in here[once]]
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(row.column(0).to_pylist() * len(rows), pa.string()),
                     pa.array(columns[2], pa.string())], ["mark", "check", "lang", "phrase"])

    phrases = named.select("language", "language_hash", "text", "marks").transform(
        map_batches, read, "mark long, check long, lang string, phrase string").distinct()
    return counts.join(phrases, ["mark", "check"]).select("lang", "phrase", "size", "n")


def word_totals(docs: DataFrame) -> DataFrame:
    """The number of words of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column(1))
                _, _, first = spans(~(CUTS | BLANKS)[data], offsets)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first))], ["lang", "total"])

    return hashed_texts(docs).select("language", "text").transform(
        map_batches, count, "lang string, total long").groupBy("lang").agg(F.sum("total").alias("total"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PER_LANGUAGE,
                 longest: int = LONGEST) -> DataFrame:
    """The ``most`` best phrases of two words and more in each language.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its two parts, the language's number of words ``n``, and ``score``. Phrases that
    only ever occur inside one longer phrase are left out. Ties go to the more frequent
    phrase, then to the first in the order of their UTF-8 bytes.
    """
    phrases = frequent_phrases(docs, least, longest)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2").select("lang", "n", words.alias("words"), "size")
    # A phrase inside a much longer one is also inside one that is longer by a word.
    inside = longer.select("lang", "n", F.explode(F.array(*(
        F.array_join(F.slice("words", start, F.col("size") - 1), " ") for start in (1, 2)))).alias("phrase"))
    candidates = phrases.where("size > 1").join(inside, ["lang", "phrase", "n"], "left_anti")

    cut = candidates.select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"),
                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
    parts = phrases.select("lang", "phrase", "n")
    counted = cut.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(
        parts.toDF("lang", "right", "r"), ["lang", "right"]).join(F.broadcast(word_totals(docs)), "lang")
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(total as decimal(18,0)) "
                   "div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = counted.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
