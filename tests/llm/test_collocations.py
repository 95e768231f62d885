"""Phrase collocations against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlane.llm import collocations as module
from flowlane.llm.collocations import collocations
from flowlane.llm.filters import bitmap, passes, where_maybe_in

SCHEMA = "doc_id long, text string, lang string, mark string, n int"


def plain(docs: list[tuple], least: int, most: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    rows = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for phrase, a in frequent.items():
            if any(len(o) > len(phrase) and b >= a and any(o[i:i + len(phrase)] == phrase for i in range(len(o)))
                   for o, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k,
                                  f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def invented(odd_texts: list) -> list[tuple]:
    draw = random.Random(2)
    words = ["New", "york", "city", "é", "漢字", "a", "b", "c\x1c", "D-d"]
    docs = [" ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n", "\t", "  ", "\x0b"])
                     for _ in range(draw.choice([3, 30, 90]))) for _ in range(150)]
    docs += ["we the people of the united states"] * 30 + odd_texts
    return [(i % 50, text, draw.choice(["en", "en", "de", None]), "x", 1) for i, text in enumerate(docs)]


@pytest.mark.parametrize("least, most", [(3, 10_000), (20, 7)])
def test_equals_plain_counts(spark, odd_texts, least, most):
    docs = invented(odd_texts)
    found = collocations(spark.createDataFrame(docs, SCHEMA).repartition(6), least, most).collect()
    assert {tuple(row) for row in found} == plain(docs, least, most)
    assert len(found) == len(set(found)) >= 7


def test_phrases_that_share_a_fingerprint(spark, odd_texts, monkeypatch):
    """The first fingerprint is cut to six bits, so nearly every phrase shares its own."""
    class Cut(module.PhraseHashes):
        def phrases(self, size):
            begins, first, second = super().phrases(size)
            return begins, first >> np.uint64(58) << np.uint64(58), second

    monkeypatch.setattr(module, "PhraseHashes", Cut)
    docs = invented(odd_texts)
    found = collocations(spark.createDataFrame(docs, SCHEMA), 5, 1000).collect()
    assert {tuple(row) for row in found} == plain(docs, 5, 1000)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bitmaps_lose_no_key(spark):
    keys = spark.range(0, 3_000_000, 1000)
    near = where_maybe_in(spark.range(3_000_000).toDF("x"), "x", keys, "id")
    assert near.join(keys, F.col("x") == F.col("id")).count() == 3000
    assert near.count() < 5000
    hashes = spark.range(100_000).select(F.xxhash64("id").alias("h")).toArrow()["h"].to_numpy()
    bits = bitmap(spark.range(1000), F.xxhash64("id"), 20)
    passed = passes(bits, hashes.view(np.uint64))
    assert passed[:1000].all() and passed.sum() < 1300
