"""Licence scans, page archives, quality rules and source mixes against plain versions."""

from __future__ import annotations

import functools
import hashlib
import random
import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from flowlane.llm import licences, mixing, quality_rules, warc
from flowlane.llm.queries import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(spark, small, odd_texts):
    rows = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    rows += odd_texts
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)],
                                 "doc_id long, text string, score string"), rows


def test_named_licences(spark, small, odd_texts):
    df, texts = texts_of(spark, small, odd_texts)
    found = {r.doc_id: r for r in licences.scan_licences(df, licences.document_frequencies(df)).collect()}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in licences.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {x for _, x in places} <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_templates_match_with_few_changes(spark):
    bsd = next(text for label, _, text in licences.TEMPLATES if label == "bsd")
    rows = [(1, "Copyright 2020. " + bsd.title()), (2, bsd.replace("modification", "changes")),
            (3, "conditions are met with binary forms")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.scan_licences(df, licences.document_frequencies(df)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["bsd", "bsd", ""]
    assert found[0].score == 1 and 0.7 < found[1].score < 1 and found[0].n_base == 0


def test_every_notice_of_a_text_is_found(spark):
    notices = [text for _, _, text in licences.TEMPLATES]
    texts = [" and then ".join(some) for n in (2, 4) for some in combinations(notices, n)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licences.scan_licences(df, licences.document_frequencies(df)).collect():
        quoted = {label for label, _, text in licences.TEMPLATES if text in row.text}
        assert quoted <= set(row.labels.split(",")) and row.score == 1


def test_words_in_order_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(200):
        template = [rng.randrange(4) for _ in range(rng.randrange(1, 14))]
        text = [-1] * 30 + [rng.randrange(4) for _ in range(rng.randrange(14))] + [-1] * 30
        start = rng.randrange(20, 45)

        @functools.cache
        def most(i: int, j: int) -> int:
            """From template word i on, with text word j next."""
            if i == len(template) or abs(j - i) > licences.SLACK:
                return 0 if i == len(template) else -99
            return max((template[i] == text[start + j]) + most(i + 1, j + 1), most(i + 1, j), most(i, j + 1))

        want = max(most(0, j) for j in range(-licences.SLACK, licences.SLACK + 1))
        assert licences.matches_in_order(np.array(text), np.array([start]), np.array(template))[0] == want


def test_best_place_of_a_template_is_found():
    rng = random.Random(1)
    index = licences.LicenceIndex({word: rng.randrange(9) for word in licences.vocabulary()})
    for _ in range(60):
        words = np.concatenate([index.templates[rng.randrange(len(index.templates))] for _ in range(3)])
        found = np.array([-1 if rng.random() < 0.3 else w for w in words.tolist() if rng.random() < 0.99])[rng.randrange(4):]
        labels, best = set(), 0.0
        for (label, _, _), template in zip(licences.TEMPLATES, index.templates):
            n = len(template) + 2 * licences.SLACK
            padded = np.concatenate([np.full(n, -1), found, np.full(n, -1)])
            starts = np.arange(licences.SLACK, len(found) + n)
            score = licences.matches_in_order(padded, starts, template).max() / len(template)
            labels |= {label} if score >= licences.LEAST_SCORE else set()
            best = max(best, score)
        assert index.best_match(found, set(index.phrases)) == (labels, best)


def test_notices_keep_their_label_with_a_word_more_or_less(spark):
    """Every notice with a made-up word added, or a word missing, at places all over it."""
    rows = []
    for label, phrase, text in licences.TEMPLATES:
        words = licences.words_of(text)
        if len(words) < 15:
            continue
        for at in range(0, len(words), 7):
            for changed in (words[:at] + ["indeed"] + words[at:], words[:at] + words[at + 1:]):
                if phrase in " ".join(changed):
                    rows.append((label, "A file. " + " ".join(changed) + " And its text."))
    rows += [("", "We hereby grant a fee for any purpose, and distribute the software without warranty of any kind."),
             ("", "Permission is hereby granted to enter the building by the side door until nine in the evening.")]
    df = spark.createDataFrame(rows, "want string, text string")
    found = licences.scan_licences(df, licences.document_frequencies(df)).collect()
    assert [r for r in found if r.want not in r.labels.split(",") or (not r.want and r.labels)] == []


def test_pages_come_back_from_their_archives(spark, small, tmp_path):
    pages = [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").select(
        "page_id", "url", "html").collect()]
    long = "<p>ä long page</p>" * 100
    pages += [(9001, "http://x/\r\n y", long), (9002, None, long), (9003, "u", long), (9004, "u", None),
              (9005, "u", ""), (9006, "u", "short"), (9007, "u", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(df, str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", -1))
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        holder = largest[html or ""] if len(payload) >= 1000 else page_id
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.payload_bytes == len(payload)
        assert row.record_type == ("response" if holder == page_id else "revisit")
        assert row.refers_to == (None if holder == page_id else holder)
        assert row.payload == (payload if holder == page_id else None)
    for path in (tmp_path / "w").glob("part-*"):
        content = path.read_bytes()
        assert not content or struct.unpack_from("<I", content)[0] == warc.DICTIONARY_FRAME


def test_no_pages_give_no_records(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_quality_counts(spark, small, odd_texts):
    df, texts = texts_of(spark, small, odd_texts)
    ratios = quality_rules.log_ratios(quality_rules.gram_counts(df), quality_rules.gram_counts(df))
    assert abs(ratios).max() < 1e-9
    for row in quality_rules.judge_texts(df, ratios).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        phrases = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        often = {i + j for i in range(len(words) - 7) if phrases[tuple(words[i:i + 8])] > 1 for j in range(8)}
        lines = text.split("\n")
        again = sum(bool(WORD.search(x)) and x in seen for x, seen in
                    zip(lines, (set(lines[:i]) for i in range(len(lines))))) if len(lines) < 999 else 0
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(often))
        assert row.base_failed == (len(words) < 20 or 100 * len(often) > 30 * len(words))
        assert row.kept == (not row.base_failed)


def test_rules_keep_good_and_drop_broken_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = quality_verdicts(spark, small).join(labels, "doc_id").collect()
    assert not [r for r in found if r.quality == 1 and not r.base_failed and not r.kept]
    bad = [r.kept for r in found if r.quality == 0]
    assert sum(bad) <= 0.15 * len(bad)


def test_all_trusted_documents_count(spark, tables):
    n = 20_000
    folder = tables("documents", [(i, f"text number {i * i}") for i in range(n)], "doc_id long, text string")
    tables("labels", [(i, 1) for i in range(n)] * 2, "doc_id long, quality int")
    # All text is trusted, so no n-gram is more frequent in trusted text than elsewhere.
    assert quality_verdicts(spark, folder).where("abs(target_score) > 1e-9").count() == 0


def plain_targets(sizes: dict, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        left = budget - sum(target.values())
        over = [s for s in rest if left * weight[s] / sum(weight[x] for x in rest) > 2 * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        target |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("block", [5000, 10])
def test_mix_meets_every_target(spark, small, odd_texts, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select(
        "doc_id", "text", "source").collect()]
    docs += [(5000 + i, t, [None, "é", "Z", "none"][i % 4]) for i, t in enumerate(odd_texts)]
    docs += [(6000, None, "only null")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4)
    size = {i: len(WORD.findall(t or "")) for i, t, _ in docs}
    source, sizes = {i: s for i, _, s in docs}, defaultdict(int)
    for i, n in size.items():
        sizes[source[i]] += n
    targets, taken = plain_targets(sizes), defaultdict(int)
    found = mixing.mix_sources(df).collect()
    assert len(found) == len(docs)
    for row in found:
        assert row["size"] == size[row.doc_id] and row.source_size == sizes[source[row.doc_id]]
        assert row.target == pytest.approx(targets[source[row.doc_id]])
        assert 0 <= row.taken <= 2 * row["size"]
        taken[source[row.doc_id]] += row.taken
    assert taken == {s: int(t + 1e-6) for s, t in targets.items()}
    assert {tuple(r) for r in found} == {tuple(r) for r in mixing.mix_sources(df.repartition(2)).collect()}

    mixed, words = mixing.mixed_documents(df), defaultdict(int)
    assert mixed.columns == df.columns
    for row in mixed.collect():
        words[row.source] += len(WORD.findall(row.text))
        assert next(t for i, t, _ in docs if i == row.doc_id).startswith(row.text)
    assert words == {s: n for s, n in taken.items() if n}


def test_repeated_rows_are_mixed_together(spark):
    """Columns named like the mix's own do not matter."""
    rows = [(1, "one two three four five six", "a", 7)] * 3 + [(2, "one two three", "a", 8), (3, "four", "b", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_id long")
    wanted = {row.doc_id: 0 for row in df.collect()}
    for row in mixing.mix_sources(df).collect():
        wanted[row.doc_id] += row.taken
    mixed = mixing.mixed_documents(df)
    found = dict.fromkeys(wanted, 0)
    for row in mixed.collect():
        found[row.doc_id] += len(row.text.split())
        assert row.mix_id == row.doc_id + 6
    assert found == wanted and mixed.columns == df.columns


def test_mixing_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(df).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], df.schema)
    assert [r.taken for r in mixing.mix_sources(blank).collect()] == [0, 0]
