"""Byte-level BPE and token files, compared with the public tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from flowlane.llm.bpe import SPLIT_PATTERN, BytePairEncoder, decode_ids, encode_texts
from flowlane.llm.token_files import TextTokenizer, file_bases, id_type, read_token_files, write_token_files


def reference_encoding(rank_file):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=BytePairEncoder(rank_file).ranks)


def test_ids_equal_those_of_the_library(rank_file, odd_texts):
    own, other = BytePairEncoder(rank_file), reference_encoding(rank_file)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "the", "é", "漢", "22", "'s", "'", "!!", "\xa0", "\x1c", "lll" * 9]
    texts = [t for t in odd_texts if t is not None] + [
        "".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(3000)] + [
        "".join(rng.choices("abenrst", k=k)) for k in (255, 256, 257, 3000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == other.encode_ordinary(text), text


def test_a_full_memo_changes_no_ids(rank_file, monkeypatch):
    monkeypatch.setattr("flowlane.llm.bpe.MEMO_WORDS", 3)
    own, other = BytePairEncoder(rank_file), reference_encoding(rank_file)
    for text in ["one two three four five", "five six one seven two", "two one nine five"] * 2:
        assert np.frombuffer(own.encode([text])[0], "<i4").tolist() == other.encode_ordinary(text)


def test_decoding_gives_the_text_back(spark, rank_file, odd_texts):
    rows = [(i, t, f"clash {i}") for i, t in enumerate(odd_texts)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(df, rank_file), rank_file).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.decoded) == (row.text or "").encode()
        assert (len(row.ids) == 0) == (not row.text)


def test_null_ids_give_empty_bytes(spark, rank_file):
    df = spark.createDataFrame([(1, [0, 1]), (2, None), (3, []), (4, [1])], "doc_id long, ids array<int>")
    found = {r.doc_id: bytes(r.decoded) for r in decode_ids(df, rank_file).collect()}
    assert found == {1: b'!"', 2: b"", 3: b"", 4: b'"'}


def test_encoding_an_empty_table(spark, rank_file):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(df, rank_file), rank_file).count() == 0


def test_words_have_the_library_s_ids_whatever_stands_around_them(tokenizer_file, odd_texts):
    own = TextTokenizer(tokenizer_file, "<u2")
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "The", "\u00e9", "\u00c9", "\u6f22", "\u3000", "\xa0",
             "\x85", "\u0301", "22", "'s", "'", "'re", "!!", ".", "_", "\x1c", "\x00", "<|endoftext|>"]
    texts = [*odd_texts, *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000))]
    expected = own.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, ids, other in zip(texts, own.encode(pa.array(texts)), expected, strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == other.ids, text


def test_a_word_is_tokenized_once_whatever_mark_follows(tokenizer_file, monkeypatch):
    own, seen = TextTokenizer(tokenizer_file, "<u2"), []
    encode_new = own.encode_new
    monkeypatch.setattr(own, "encode_new", lambda words: seen.extend(words) or encode_new(words))
    own.encode(pa.array(["green tea, black tea. white tea!", "more tea\nand tea"]))
    own.encode(pa.array(["(tea) or tea?"]))
    assert [word for word in seen if "tea" in word] == [" tea", "tea"]


def test_token_files_hold_the_ids_in_order(spark, tokenizer_file, odd_texts, tmp_path):
    rows = [(100 - i, t) for i, t in enumerate(odd_texts)] + [(None, "no id"), (7, "b"), (7, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    dtype = write_token_files(df, tokenizer_file, path)
    assert dtype == "<u2"
    tokenizer = Tokenizer.from_str(tokenizer_file)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = read_token_files(spark, path, dtype).collect()
    assert sorted((r.start, r.doc_id, zlib.crc32(r.ids)) for r in found) == sorted(
        (s, d, c) for d, s, c in expected)
    flat = b"".join(open(r.path.removeprefix("file:"), "rb").read()
                    for r in file_bases(spark, path, dtype).orderBy("before").collect())
    assert len(flat) == 2 * start


def test_several_token_files_continue_each_other(spark, tokenizer_file, small, tmp_path, monkeypatch):
    monkeypatch.setattr("flowlane.llm.token_files.FILE_TEXT_BYTES", 300_000)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    path = str(tmp_path / "tokens")
    dtype = write_token_files(docs, tokenizer_file, path)
    assert file_bases(spark, path, dtype).count() > 3
    end = 0
    for row in sorted(read_token_files(spark, path, dtype).collect(), key=lambda r: r.doc_id):
        assert row.start == end
        end += len(row.ids) // 4


def test_files_are_ordered_by_number(spark, tmp_path):
    folder = tmp_path / "kind=tokens"
    folder.mkdir()
    for number, size in ((99_998, 2), (99_999, 4), (100_000, 6)):
        (folder / f"part-{number:05}-c000.txt").write_bytes(bytes(size))
    bases = {r.name[5:11].strip("-"): r.before for r in file_bases(spark, str(tmp_path), "<u2").collect()}
    assert bases == {"99998": 0, "99999": 1, "100000": 3}


def test_no_documents_give_no_tokens(spark, tokenizer_file, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    assert read_token_files(spark, path, write_token_files(df, tokenizer_file, path)).count() == 0


def test_type_of_ids():
    assert id_type(0, 50_256) == "<u2"
    assert id_type(50_256, 50_256) == "<u4"
