"""Documents as flat files of token ids, for training readers that map them into memory.

A written folder holds

- ``kind=tokens``: files of unsigned little-endian integers, the ids of all documents in
  ascending order of their id, each document closed by an end id;
- ``kind=offsets``: for each of these files one of the same name with two signed 64-bit
  integers per document: its id, and where it ends in the token file.

A file's first token stands as far into the corpus as all files before it are long, so the
files' bases are prefix sums of their lengths (``file_bases``).

Null and empty texts hold the end id alone. Documents without an id come first; they read
back with a null id. Repeated ids stand together in the order of their texts. An empty
table gives no files and reads back as no rows.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, compress, islice, pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from flowlane.llm.arrow import kept_in_worker, map_batches, text_bytes, text_slices
from flowlane.llm.bpe import MEMO_CHARS, MEMO_WORDS
from flowlane.llm.storage import write_exact_bytes

END_ID = 0
FILE_TEXT_BYTES = 64 << 20
READ_DOCUMENTS = 500
JOINED_WORDS = 1000
ONE_WORD = re.compile(r" \S+")
SPACE = "\u0120"  # how byte-level vocabularies write a space
NO_ID = -(1 << 63)
# Kinds of characters.
LETTER, MARK, OTHER_VISIBLE, BREAK, BLANK = 1, 2, 4, 8, 16
VISIBLE = LETTER | MARK | OTHER_VISIBLE


def byte_kinds() -> np.ndarray:
    """What each byte says about the character that it begins; 0 if that is unclear."""
    kinds = np.zeros(256, np.uint8)
    kinds[0xC3:0xE0] = OTHER_VISIBLE  # from U+00C0 to U+07FF no character is white space
    kinds[0x21:0x7F] = MARK
    kinds[list(b"'0123456789")] = OTHER_VISIBLE
    kinds[list(string.ascii_letters.encode())] = LETTER
    kinds[list(b"\t\n\v\f\r")] = BREAK
    kinds[0x20] = BLANK
    return kinds


KINDS = byte_kinds()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of texts in a row, and where the last one ends.

    These are places where byte-level tokenizers always cut, whatever stands around them, so
    that the ids of a word do not depend on its neighbours: before a space that a visible
    character follows, between an ASCII letter and a following digit, mark or white space, between
    a mark other than an apostrophe and a following letter or white space, and after a single line
    break or tab. Places that need a closer look are left out, which only makes longer words.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        kinds = KINDS[data]
        left, right = kinds[:-1], kinds[1:].copy()
        ends = offsets[(offsets > 0) & (offsets < len(data))]
        right[ends - 1] = 0  # the next text's first character follows nothing
        starts[:-2] = (left == BLANK) & (right & VISIBLE > 0)
        starts[1:-1] |= (left == LETTER) & (right > LETTER) & (data[1:] < 0x80)
        starts[1:-1] |= (left == MARK) & (right & (LETTER | BREAK | BLANK) > 0)
        starts[2:-1] |= (left[:-1] & (LETTER | MARK) > 0) & (left[1:] == BREAK) & (right[1:] & VISIBLE > 0)
    starts[offsets] = True
    return np.flatnonzero(starts)


class TextTokenizer:
    """Encodes texts with a ``tokenizers`` byte-level BPE file.

    Each different word of some texts is looked up once, and the ids of short ones are
    remembered for later texts; see ``word_starts``.
    """

    def __init__(self, definition: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.dtype = np.dtype(dtype)
        tokens = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(tokens.values()) + 1, bool)
        self.begins_word[[i for token, i in tokens.items() if token.startswith(SPACE)]] = True
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as packed integers; null texts have none."""
        data, offsets = text_bytes(texts)
        starts = word_starts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        packed = self.encode_words(words.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(packed), self.dtype)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize
        places = np.cumsum(sizes) - sizes
        which = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        # Each word's ids are copied from their place in ``ids`` to where the word stands.
        found = ids[np.arange(ends[-1]) + np.repeat(places[which] - ends[:-1], sizes[which])].tobytes()
        cuts = (ends[np.searchsorted(starts, offsets)] * self.dtype.itemsize).tolist()
        return [found[a:b] for a, b in pairwise(cuts)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of different words."""
        if len(self.memo) > MEMO_WORDS:
            # Frequent words were met first.
            self.memo = dict(islice(self.memo.items(), MEMO_WORDS // 2))
        packed = list(map(self.memo.get, words))
        new = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(new, self.encode_new([words[i] for i in new]), strict=True):
            packed[i] = ids
            if len(words[i]) <= MEMO_CHARS:
                self.memo[words[i]] = ids
        return packed

    def encode_new(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers.

        Single words after a space go to the tokenizer joined, many to a text. Their ids are
        told apart by the spaces, before each of which the tokenizer cuts.
        """
        single = [ONE_WORD.fullmatch(text) is not None for text in texts]
        groups = list(batched(compress(texts, single), JOINED_WORDS))
        joined: list[bytes] = []
        for ids in self.library_ids(["".join(group) for group in groups]):
            cuts = np.flatnonzero(self.begins_word[ids]) * self.dtype.itemsize
            data = ids.tobytes()
            joined += [data[a:b] for a, b in pairwise([*cuts.tolist(), len(data)])]
        others = self.library_ids([text for text, one in zip(texts, single) if not one])
        words, rest = iter(joined), (ids.tobytes() for ids in others)
        return [next(words if one else rest) for one in single]

    def library_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.frombuffer(array(self.dtype.char, encoding.ids), self.dtype)


def id_type(end_id: int, largest_id: int) -> str:
    """The narrowest type that holds the ids and ends ``end_id`` with a zero byte.

    That byte is what closes a document in the files.
    """
    for dtype, bits in (("<u2", 16), ("<u4", 32)):
        if largest_id < 1 << bits and end_id < 1 << (bits - 8):
            return dtype
    raise ValueError("token ids need more than 32 bits")


def write_token_files(docs: DataFrame, definition: str, path: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID, largest_id: int = 65_535) -> str:
    """Write the ids of all texts under ``path``; returns the type of the ids.

    ``definition`` is the content of a tokenizer file, ``largest_id`` the largest id that
    it gives. Files hold about ``FILE_TEXT_BYTES`` of text each.
    """
    dtype = id_type(end_id, largest_id)
    end = np.array([end_id], dtype).tobytes()
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = StructType([StructField("kind", StringType(), False), StructField("at", LongType()),
                         StructField("value", BinaryType())])

    owner = f"token files {dtype} {sha256(definition.encode()).hexdigest()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_in_worker(owner, lambda: TextTokenizer(definition, dtype))
        at, length = 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [x + end for x in tokenizer.encode(part.column(1))]
                ends = length + np.cumsum([len(x) for x in ids]) // len(end)
                length = int(ends[-1])
                names = part.column(0).fill_null(NO_ID).to_numpy()
                places = np.column_stack([names, ends]).astype("<i8")
                n = len(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array(["offsets"] * n + ["tokens"] * n),
                    pa.array(np.tile(np.arange(at, at + n), 2)),
                    # The writer adds each row's last byte.
                    pa.array([x.tobytes()[:-1] for x in places] + [x[:-1] for x in ids],
                             pa.binary())], schema.names)
                at += n

    ordered = rows.repartitionByRange(int(size // FILE_TEXT_BYTES) + 1, "id").sortWithinPartitions(
        "id", "text")
    encoded = ordered.transform(map_batches, encode, schema, (owner,))
    write_exact_bytes(encoded.sortWithinPartitions("kind", "at"), path, "\0", "kind")
    return dtype


def file_bases(spark: SparkSession, path: str, dtype: str) -> DataFrame:
    """Each token file's ``path`` and ``name``, and the number of tokens ``before`` it."""
    files = spark.read.format("binaryFile").load(f"{path}/kind=tokens").select(
        "path", F.substring_index("path", "/", -1).alias("name"),
        (F.col("length") / np.dtype(dtype).itemsize).cast("long").alias("n"))
    # By number: names as text put part-100000 before part-99999.
    number = F.regexp_extract("name", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "name").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def map_tokens(uri: str, dtype: str) -> np.ndarray:
    """The ids of one token file: mapped where its folder is mounted, else fetched."""
    if urlparse(uri).scheme in ("", "file"):
        return np.memmap(unquote(urlparse(uri).path), dtype, "r")
    store, name = pyarrow.fs.FileSystem.from_uri(uri)
    with store.open_input_file(name) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_files(spark: SparkSession, path: str, dtype: str) -> DataFrame:
    """Read written documents back.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``, the
    document's ids as packed little-endian 32-bit integers.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("start", LongType()),
                         StructField("ids", BinaryType())])
    if not stored_files(spark, path):
        return spark.createDataFrame([], schema)
    bases = file_bases(spark, path, dtype)
    offsets = spark.read.format("binaryFile").load(f"{path}/kind=offsets").select(
        F.substring_index("path", "/", -1).alias("name"), "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = map_tokens(row["path"], dtype)
                places = np.frombuffer(row["content"], "<i8").reshape(-1, 2)
                starts = np.concatenate(([0], places[:-1, 1]))
                for at in range(0, len(places), READ_DOCUMENTS):
                    part = slice(at, at + READ_DOCUMENTS)
                    names = places[part, 0]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names, mask=names == NO_ID), pa.array(starts[part] + row["before"]),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in
                                  zip(starts[part], places[part, 1])], pa.binary())], schema.names)

    files = offsets.join(bases, "name").select("path", "before", "content")
    # A file per task: the rows are small, but each stands for a whole token file.
    return files.repartition(max(1, bases.count()), "path").transform(map_batches, read, schema)


def stored_files(spark: SparkSession, path: str) -> bool:
    """Whether any document was written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/kind=tokens")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
