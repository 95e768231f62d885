"""Find the passages that documents share with a list of test items.

Used to keep benchmark questions out of training text. Words are runs of ASCII letters,
digits and all characters beyond ASCII, with A-Z in lower case. Every ten words in a row of
an item make a phrase; an item of fewer words is one phrase. A document word inside any
occurrence of a phrase is to be removed.

The documents are indexed, not the items: a task builds an FM-index for each shard of its
text. Phrases are searched backwards, all at once, through the ranks of a wavelet tree, and
their occurrences located from sampled suffix positions. Only stretches of text that consist
of item words can hold a phrase, so nothing else is indexed.

Null and empty texts have no words; items without words have no phrase, and items without an
id are found but not named. Rows that share an id are each searched. Words are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns, text_bytes
from flowlane.llm.hashing import LOWER, owners, span_hashes, spans
from flowlane.llm.licences import WORD_BYTES

PHRASE_WORDS = 10
PART_BYTES = 2 << 20
SHARD_WORDS = 1 << 19
SEGMENT_WORDS = 118
SAMPLE_EVERY = 8
SPANS = "array<struct<start:int,end:int>>"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = spans(WORD_BYTES[data], offsets)
    return span_hashes(data, starts, ends), first


@dataclass
class Phrases:
    """Distinct phrases as word numbers (from 1), their last words on the right."""

    vocabulary: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], size: int) -> Phrases:
        words, first = words_of(pa.array(texts, pa.string()))
        vocabulary, numbers = np.unique(words, return_inverse=True)
        found: dict[bytes, set[str]] = {}
        for i, name in enumerate(ids):
            own = numbers[first[i]:first[i + 1]].astype("<i4") + 1
            for start in range(max(1, len(own) - size + 1) if len(own) else 0):
                items = found.setdefault(own[start:start + size].tobytes(), set())
                if name is not None:
                    items.add(name)
        sizes = np.array([len(phrase) // 4 for phrase in found], np.int64)
        matrix = np.frombuffer(b"".join(p.rjust(4 * size, b"\0") for p in found), "<i4")
        return cls(vocabulary, matrix.reshape(-1, size), sizes, [sorted(i) for i in found.values()])

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words of no phrase."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words, place + 1, 0).astype(np.int32)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The begins of all suffixes of ``text``, sorted; each 0 ends a suffix.

    Of suffixes that are equal up to their ends, the earlier one comes first. The ranks by
    the first words double in length until all suffixes differ.
    """
    n, ends = len(text), np.flatnonzero(text == 0)
    left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    bits = int(text.max(initial=0)).bit_length() or 1
    depth, key = max(1, 62 // bits), np.zeros(n, np.int64)
    for i in range(depth):
        later = np.zeros(n, np.int64)
        later[:max(0, n - i)] = text[i:]
        key = (key << bits) | np.where(left >= i, later, 0)
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]) | (left[order[1:]] < depth)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while not new.all():
        open_ = np.flatnonzero(~new | np.append(~new[1:], False))
        begins = order[open_]
        key = rank[begins] * n + rank[np.minimum(begins + depth, n - 1)]
        by = np.argsort(key, kind="stable")
        order[open_], key, depth = begins[by], key[by], 2 * depth
        new[open_[1:]] |= (key[1:] != key[:-1]) | (left[order[open_[1:]]] < depth)
        rank[order[open_]] = np.maximum.accumulate(np.where(new[open_], open_, 0))
    return order


class WaveletTree:
    """Counts a symbol's occurrences before any position; one level per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(largest.bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))),
                                len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.begins = self.descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[places]
            places = np.where(symbols >> bit & 1, zeros + before, places - before)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.descend(symbols, places) - self.begins[symbols]


class ShardIndex:
    """An FM-index of word numbers; 0 ends a segment of text and is in no phrase."""

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        self.before = text[order - 1]
        self.tree = WaveletTree(self.before, largest)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        # Segments' begins are sampled too, so no walk crosses from one into another.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Found phrases, and the rows of the sorted suffixes that begin with each."""
        found = np.arange(len(phrases.sizes))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.before))
        for step in range(1, phrases.words.shape[1] + 1):
            word = phrases.words[found, -step]
            more = word > 0  # shorter phrases are complete
            low = np.where(more, self.first[word] + self.tree.rank(word, low), low)
            high = np.where(more, self.first[word] + self.tree.rank(word, high), high)
            found, low, high = (x[low < high] for x in (found, low, high))
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in the given rows begin, from the nearest sample before each."""
        steps, waiting = np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(waiting := waiting[~self.sampled[rows[waiting]]]):
            word = self.before[rows[waiting]]
            rows[waiting] = self.first[word] + self.tree.rank(word, rows[waiting])
            steps[waiting] += 1
        return self.samples[self.sample_at[rows]] + steps


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of each range, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def occurrences(numbers: np.ndarray, first: np.ndarray,
                phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and the words at which they begin, shard by shard.

    ``numbers`` has the word numbers of several texts, ``first`` each text's first word.
    """
    starts, ends, _ = spans(numbers > 0, first)
    long = ends - starts >= phrases.sizes.min()
    starts, ends = starts[long], ends[long]
    # Segments overlap by a phrase but one word, so each phrase lies whole in one of them.
    pieces = -(-(ends - starts) // SEGMENT_WORDS)
    begins = np.repeat(starts, pieces) + SEGMENT_WORDS * ranges(np.zeros(len(pieces), np.int64), pieces)
    sizes = np.minimum(np.repeat(ends, pieces), begins + SEGMENT_WORDS + phrases.words.shape[1] - 1) - begins
    shard = np.cumsum(sizes + 1) // SHARD_WORDS
    for edge in np.split(np.arange(len(begins)), np.flatnonzero(np.diff(shard)) + 1):
        if not len(edge):
            continue
        places = ranges(begins[edge], sizes[edge] + 1)
        text = numbers[np.minimum(places, len(numbers) - 1)]
        text[np.cumsum(sizes[edge] + 1) - 1] = 0
        index = ShardIndex(text, len(phrases.vocabulary))
        found, low, high = index.search(phrases)
        yield np.repeat(found, high - low), places[index.locate(ranges(low, high - low))]


def mark_texts(phrases: Phrases, texts: pa.Array) -> list[pa.Array]:
    """Per text: number of words, spans of words inside phrases, and the phrases' items."""
    words, first = words_of(texts)
    text, n = owners(first), len(texts)
    change, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    if len(words) and len(phrases.sizes):
        for phrase, begin in occurrences(phrases.numbers(words), first, phrases):
            np.add.at(change, begin, 1)
            np.add.at(change, begin + phrases.sizes[phrase], -1)
            pairs.append(np.unique(np.column_stack([text[begin], phrase]), axis=0))
    starts, ends, first_span = spans(np.cumsum(change[:-1]) > 0, first)
    offset = first[owners(first_span)]
    items: list[set[str]] = [set() for _ in range(n)]
    for i, phrase in np.concatenate(pairs):
        items[i].update(phrases.items[phrase])
    places = pa.StructArray.from_arrays([pa.array((x - offset).astype(np.int32)) for x in (starts, ends)],
                                        ["start", "end"])
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(first_span.astype(np.int32), places),
            pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


def phrase_parts(items: DataFrame, key: str, text: str, size: int) -> Iterator[Phrases]:
    """The items' phrases in parts of bounded size, at least one."""
    ids, texts, held = [], [], 0
    for row in items.select(F.col(key).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= PART_BYTES:
            yield Phrases.of(ids, texts, size)
            ids, texts, held = [], [], 0
    yield Phrases.of(ids, texts, size)


def merged(spans_: Column) -> Column:
    """Spans in order, those that touch or overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans_), F.array().cast(SPANS), add)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Add what each document shares with ``items``.

    New columns, which replace any of their names: ``n_words``; ``spans``, the runs of words
    (from 0, end exclusive) to remove; ``items``, the ids of the items found, as sorted text.
    Items are sent to the tasks in parts of about ``PART_BYTES``; each part reads all texts.
    """
    context, parts = docs.sparkSession.sparkContext, 0
    for phrases in phrase_parts(items, item_key, item_text, phrase_words):
        shared = context.broadcast(phrases)
        docs = add_text_columns(
            docs, text, f"n_words long, spans_{parts} {SPANS}, items_{parts} array<string>",
            lambda shared=shared: lambda texts: mark_texts(shared.value, texts))
        parts += 1
    names = [(f"spans_{i}", f"items_{i}") for i in range(parts)]
    if parts == 1:
        return docs.drop("spans", "items").withColumnsRenamed(dict(zip(names[0], ("spans", "items"))))
    found = docs.withColumn("spans", merged(F.concat(*(s for s, _ in names)))).withColumn(
        "items", F.array_sort(F.array_distinct(F.concat(*(i for _, i in names)))))
    return reduce(lambda df, pair: df.drop(*pair), names, found)
