"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from flowlane.llm import jaccard
from flowlane.llm.components import components
from flowlane.llm.jaccard import cut_into_fragments

BLANKS = " \t\n\x0b\x0c\r"


def shingles(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in BLANKS:
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def expected_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, own in sets:
        for s in own:
            holders.setdefault(s, []).append((i, own))
    seen = set()
    for group in holders.values():
        for a, x in group:
            for b, y in group:
                if a < b and (a, b) not in seen:
                    seen.add((a, b))
                    if 100 * len(x & y) >= 80 * len(x | y):
                        p, q = sorted((find(a), find(b)))
                        root[q] = p
    return {i: (len(own), find(i)) for i, own in sets}


def found_groups(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(df).collect()}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_all_documents_of_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == expected_groups(rows)


@pytest.mark.parametrize("block", [1024, 16])
def test_families_of_near_copies_with_a_shared_passage(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)
    rng = random.Random(block)
    passage = [f"shared{i}" for i in range(60)]
    rows = []
    for family in range(4):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)] + passage * (family % 2)
        rows += [(len(rows) + i, edited(rng, words, rng.randrange(9))) for i in range(40)]
    rows += [(1000 + i, " ".join([f"x{rng.randrange(9999)}" for _ in range(90)] + passage))
             for i in range(60)]
    assert found_groups(spark, rows) == expected_groups(rows)


def test_odd_texts(spark, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts + ["WORD", "word word", "a b c d", "A\tb c  d", None])]
    assert found_groups(spark, rows) == expected_groups(rows)
    assert found_groups(spark, []) == {}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (2, "A b c d e f", 2), (2, "A b c d e f", 2), (None, "x", 3),
            (5, None, 4), (6, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    kept = jaccard.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.n for r in kept.collect()) == [2, 3, 4, 5]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(200, i) for i in range(201, 260)] + [(7, 7)]
    df = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.root for r in components(df).collect()}
    assert found == {i: 50 for i in range(50, 91)} | {i: 200 for i in range(200, 260)}


def test_fragments_take_as_much_room_however_many_there_are(spark, small):
    """Rows and bytes follow the text: a document is stored only where it has shingles."""
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id as id", "text").coalesce(1)

    def measure(fragments: int) -> tuple[int, int, int]:
        rows = cut_into_fragments(docs, fragments).toArrow()
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
            out.write_table(rows.combine_chunks())
        return sum(len(t.as_py()) for t in rows["tokens"]) // 4, rows.num_rows, packed.getvalue().size

    shingles, _, few = measure(8)
    again, rows, many = measure(800)
    assert shingles == again and rows <= 800 * (1 + shingles // (64 * 800))
    assert many < 1.25 * few
