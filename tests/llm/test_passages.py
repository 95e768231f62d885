"""The search for shared passages against a plain search through all words."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from flowlane.llm import passages
from flowlane.llm.passages import Phrases, ShardIndex, find_passages, mark_texts, suffix_order

DOCS = "doc_id long, text string, spans string, n int"
ITEMS = "item_id long, text string"


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text: str | None, items: list[tuple]) -> tuple[int, list[tuple[int, int]], list[str]]:
    words, hit, named = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        for start in range(max(1, len(own) - 9) if own else 0):
            phrase = own[start:start + 10]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    named.add(name)
    starts = [i for i in sorted(hit) if i - 1 not in hit]
    ends = [i + 1 for i in sorted(hit) if i + 1 not in hit]
    return len(words), list(zip(starts, ends)), sorted(str(x) for x in named if x is not None)


def invented(odd_texts: list) -> tuple[list, list]:
    """Texts of few words, so that passages repeat within and between them."""
    draw = random.Random(3)

    def text(n: int) -> str:
        return " ".join(draw.choice(["a", "b", "É", "7x"]) for _ in range(n))

    items = [(i, text(draw.choice([1, 9, 10, 11, 14]) + 4)) for i in range(40)]
    items += [(50, "two words"), (51, None), (52, ""), (None, items[0][1]), (7, items[3][1]), (53, "?!")]
    docs = [f"{text(draw.choice([0, 3, 12, 40]))}, {draw.choice(items[:40])[1].upper()}" if i % 3
            else text(200) for i in range(60)]
    copied = " ".join([items[1][1], "unseen", items[2][1]])
    return [(i, t, "x", 1) for i, t in enumerate([*docs, copied, copied, copied * 40, *odd_texts])], items


@pytest.mark.parametrize("part_bytes", [2 << 20, 300])
def test_equals_a_plain_search(spark, odd_texts, monkeypatch, part_bytes):
    monkeypatch.setattr(passages, "PART_BYTES", part_bytes)
    docs, items = invented(odd_texts)
    found = find_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {"doc_id", "text", "n", "n_words", "spans", "items"} == set(found.columns)
    rows = {row.doc_id: row for row in found.collect()}
    assert len(rows) == len(docs)
    for key, text, *_ in docs:
        row = rows[key]
        assert (row.n_words, [tuple(s) for s in row.spans], row.items) == plain_search(text, items), text


def test_small_shards_find_the_same(odd_texts, monkeypatch):
    docs, items = invented(odd_texts)
    phrases = Phrases.of([str(key) for key, _ in items], [text for _, text in items], 10)
    texts = pa.array([row[1] for row in docs])
    whole = [column.to_pylist() for column in mark_texts(phrases, texts)]
    monkeypatch.setattr(passages, "SHARD_WORDS", 150)
    assert [column.to_pylist() for column in mark_texts(phrases, texts)] == whole


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words", "", 0)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.spans, r["items"]) for r in find_passages(docs, none).collect()] == [(2, [], [])]
    assert find_passages(docs.limit(0), none).count() == 0


def test_suffixes_are_sorted_and_all_places_located():
    draw = np.random.default_rng(1)
    text = draw.integers(1, 3, 3000).astype(np.int32)
    text[1000:2000] = text[:1000]
    text[draw.integers(0, 3000, 40)] = 0
    text[-1] = 0
    ends = np.flatnonzero(text == 0)
    own = [(text[i:ends[np.searchsorted(ends, i)]].tolist(), i) for i in range(len(text))]
    order = suffix_order(text)
    assert order.tolist() == [i for _, i in sorted(own)]
    assert ShardIndex(text, 2).locate(np.arange(len(text))).tolist() == order.tolist()
