"""Words, lines and runs of words of many texts at once, as 64-bit hashes.

Everything works on the UTF-8 bytes of a slice of texts (see ``arrow.text_bytes``), so a
step costs a few numpy operations for thousands of documents and no Python object per word.
"""

from __future__ import annotations

import numpy as np

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)

STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (one-to-one)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def spans(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True inside each text: begins, ends, and each text's first run.

    The third array has one entry more than there are texts, so text i has the runs from
    ``first[i]`` to ``first[i + 1]``.
    """
    n = len(member)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    padded = np.concatenate(([False], member, [False]))
    starts = np.flatnonzero(member & (cut[:n] | ~padded[:n]))
    ends = np.flatnonzero(member & (cut[1:] | ~padded[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are not empty and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    inner = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
    powers = np.concatenate(([1], np.cumprod(np.full(int(sizes.max()), STEP)))).astype(np.uint64)
    values = BYTE_VALUES[data[inner + np.repeat(starts, sizes)]] * powers[inner]
    return mix(np.add.reduceat(values, begins) + sizes.astype(np.uint64))


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each run belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and the word each begins at."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, power = np.zeros(count, np.uint64), np.uint64(1)
    for i in range(size):
        total += words[i:i + count] * power
        power = np.uint64(int(power) * int(WORD_STEP) & 0xFFFFFFFFFFFFFFFF)
    room = np.repeat(first[1:], np.diff(first))[:count] - np.arange(count)
    begins = np.flatnonzero(room >= size)
    return mix(total[begins]), begins


def repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text holds it more than once, and whether held it before."""
    order = np.lexsort((keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int,
               buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every ``size`` consecutive bytes of a text, and each text's first one.

    ``size`` is 4 at most and ``buckets`` a power of two.
    """
    count = max(0, len(data) - size + 1)
    grams = np.zeros(count, np.uint32)
    for i in range(size):
        grams = (grams << np.uint32(8)) | data[i:i + count]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - (buckets - 1).bit_length())
    room = np.ones(count, bool)
    for end in offsets[1:-1]:
        room[max(0, end - size + 1):end] = False
    held = np.concatenate(([0], np.cumsum(room)))
    return grams[room], held[np.minimum(offsets, count)]
