"""Byte-level BPE encoding and decoding.

A text is cut by a split pattern and each match is merged by itself: a segment tree over
the match's byte positions stores the leftmost smallest pair rank, and a merge updates
the two live neighbours in logarithmic time, so a match of any length costs
n log n. Words repeat, so the ids of short ones are remembered in a bounded memo; the trees
of new ones are worked on side by side.

A null or empty text has no ids; decoding no ids gives empty bytes. Repeated rows are
encoded each; further columns pass through.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from flowlane.llm.arrow import add_text_columns, kept_in_worker, map_batches, text_bytes

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# The pattern always cuts before a space that a visible character follows.
WORD_START = re.compile(r" (?=\S)")
MEMO_WORDS = 400_000
MEMO_CHARS = 48
NO_RANK = -1
NO_PAIR = 1 << 62
# Leaves of the segment trees that are worked on together.
TREE_LEAVES = 1 << 16
LONG_MATCH = 256


class WordMemo:
    """Encodes texts word by word and remembers the ids of short words.

    ``encode_new`` returns the packed ids of each text in a list. The tokenizer must always
    cut before a space that a visible character follows, so that a word's ids do not
    depend on its neighbours.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new, self.memo = encode_new, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's packed ids."""
        if len(self.memo) > MEMO_WORDS:
            # Frequent words were met first.
            self.memo = dict(islice(self.memo.items(), MEMO_WORDS // 2))
        memo = self.memo
        split = [WORD_START.split(t or "") for t in texts]
        starts = self.encode_new([words.pop(0) for words in split])  # no space before these
        new = list({w for words in split for w in words if w not in memo})
        memo.update(zip(new, self.encode_new([" " + w for w in new])))
        encoded = [start + b"".join(map(memo.__getitem__, words))
                   for start, words in zip(starts, split)]
        for word in new:
            if len(word) > MEMO_CHARS:
                del memo[word]
        return encoded


class PairRanks:
    """The ranks of neighbouring tokens, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()] + [NO_RANK], np.int64)
        self.pairs = np.append(self.pairs, -1)
        self.of_byte = np.array([ranks.get(bytes([i]), NO_RANK) for i in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank, or ``NO_RANK``."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK)


def merge(pieces: list[bytes], rank_of: PairRanks) -> list[bytes]:
    """The packed token ids of matches of the split pattern, none of them empty.

    Every match has a segment tree of its own. The trees stand side by side in one array,
    and each step makes the next merge of every match that has one left.
    """
    n = np.array([len(p) for p in pieces])
    width = 1 << int(n.max() - 1).bit_length()
    shift = width.bit_length() - 1
    column = np.arange(width)
    live = column < n[:, None]
    token = np.zeros(live.shape, np.int64)
    token[live] = rank_of.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    # Leaf i: rank of the pair that begins at i, then i, so the minimum is the leftmost.
    tree = np.full((len(n), 2 * width), NO_PAIR)
    paired = live[:, 1:]
    rank = np.full(paired.shape, NO_RANK)
    rank[paired] = rank_of(token[:, :-1][paired], token[:, 1:][paired])
    tree[:, width:-1] = np.where(rank == NO_RANK, NO_PAIR, rank << shift | column[:-1])
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                               tree[:, level + 1:2 * level:2])
        level //= 2
    # Where the parts after and before the one that begins here begin; the last column is
    # for a part that has no neighbour.
    after = np.tile(np.arange(1, width + 2), (len(n), 1))
    before = np.tile(np.arange(-1, width), (len(n), 1))

    def put(rows: np.ndarray, at: np.ndarray, rank: np.ndarray | int) -> None:
        node = width + at
        tree[rows, node] = np.where(rank == NO_RANK, NO_PAIR, rank << shift | at)
        for _ in range(shift):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(len(n))
    while True:
        rows = rows[tree[rows, 1] != NO_PAIR]
        if not len(rows):
            break
        top = tree[rows, 1]
        left = top & (width - 1)
        right = after[rows, left]
        following = after[rows, right]
        token[rows, left] = top >> shift
        live[rows, right] = False
        after[rows, left] = following
        before[rows, following] = left
        put(rows, right, NO_RANK)
        some = following < n[rows]
        r, a, b = rows[some], left[some], following[some]
        put(r, a, rank_of(token[r, a], token[r, b]))
        put(rows[~some], left[~some], NO_RANK)
        previous = before[rows, left]
        some = previous >= 0
        r, a, b = rows[some], previous[some], left[some]
        put(r, a, rank_of(token[r, a], token[r, b]))
    ids = token[live].astype("<i4").tobytes()
    ends = 4 * np.cumsum(live.sum(axis=1))
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """What ``merge`` returns, for one match: array operations don't pay for a single tree."""
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    after = list(range(1, n + 1))  # where the part that begins here ends
    before = list(range(-1, n - 1))  # where the part to the left begins
    # Leaf i: rank of the pair that begins at i, then i, so the minimum is the leftmost.
    tree = [NO_PAIR] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def put(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            value = value if value < other else other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair(i: int) -> int:
        middle = after[i]
        if middle >= n:
            return NO_PAIR
        rank = ranks.get(piece[i:after[middle]])
        return NO_PAIR if rank is None else rank * width + i

    while tree[1] != NO_PAIR:
        left = tree[1] % width
        right = after[left]
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        put(right, NO_PAIR)
        put(left, pair(left))
        if before[left] >= 0:
            put(before[left], pair(before[left]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return np.array(ids, "<i4").tobytes()


class BytePairEncoder:
    """Encodes texts by a rank file (lines of ``base64 rank``)."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(str.split, rank_file.splitlines())}
        self.whole = {token: np.int32(rank).tobytes() for token, rank in self.ranks.items()}
        self.rank_of = PairRanks(self.ranks)
        self.matches = regex.compile(pattern).findall
        self.encode = WordMemo(self.encode_new).encode

    def encode_new(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        found = [[m.encode() for m in self.matches(t)] for t in texts]
        ids = {m: self.whole.get(m) for matches in found for m in matches}
        # Matches of like length share a call: their trees are equally wide.
        unknown = sorted((m for m, known in ids.items() if known is None), key=len)
        start = 0
        while start < len(unknown) and len(unknown[start]) <= LONG_MATCH:
            widest = 1 << (len(unknown[start]) - 1).bit_length()
            part = [m for m in unknown[start:start + TREE_LEAVES // widest] if len(m) <= widest]
            ids.update(zip(part, merge(part, self.rank_of)))
            start += len(part)
        ids.update((m, merge_long(m, self.ranks)) for m in unknown[start:])
        return [b"".join(map(ids.__getitem__, matches)) for matches in found]


def token_bytes(rank_file: str) -> pa.Array:
    """Each token's bytes, at the place of its id."""
    tokens = {int(rank): base64.b64decode(token)
              for token, rank in map(str.split, rank_file.splitlines())}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def joined_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("ids without a token")
    data, starts = text_bytes(found)
    ends = starts[np.concatenate(([0], np.cumsum(sizes)))]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())


def worker_names(rank_file: str, pattern: str) -> tuple[str, str]:
    """What workers keep an encoder and a decoder under; both often run side by side."""
    digest = sha256((rank_file + pattern).encode()).hexdigest()
    return f"encoder {digest}", f"decoder {digest}"


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Lists of integers from packed little-endian 32-bit integers."""
    ends = np.cumsum([0] + [len(x) // 4 for x in encoded]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))


def read_rank_file(path: str) -> str:
    """The text of a rank file; it is small and travels to the tasks with the function."""
    with open(path, encoding="ascii") as f:
        return f.read()


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of each text as the column ``ids``."""
    owners = worker_names(rank_file, pattern)

    def make():
        encode = kept_in_worker(owners[0], lambda: BytePairEncoder(rank_file, pattern)).encode
        return lambda texts: [id_lists(encode(texts.to_pylist()))]

    return add_text_columns(df, text, f"`{ids}` array<int>", make, owners)


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give empty bytes."""
    owners = worker_names(rank_file, pattern)
    keep = df.drop(decoded)
    schema = StructType([*keep.schema.fields, StructField(decoded, BinaryType())])
    at = keep.columns.index(ids)

    def run(batches):
        tokens = kept_in_worker(owners[1], lambda: token_bytes(rank_file))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, joined_tokens(part.column(at), tokens)], schema.names)

    return map_batches(keep, run, schema, owners)
