"""Counts that describe the form of texts: words, symbols, repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowlane.llm.arrow import text_bytes
from flowlane.llm.hashing import BLANKS, owners, repeats, span_hashes, spans, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_FEED = 0x0A
PHRASE_WORDS = 8


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between white space, and each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = spans(~BLANKS[data], offsets)
    return span_hashes(data, starts, ends), first


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text:

    ``n_words`` words between white space; ``word_chars`` characters in them;
    ``n_symbols`` characters that markup and tables are made of; ``n_lines`` lines that
    hold a word; ``n_dup_lines`` those equal to an earlier line; ``n_repeat_words`` words
    in a phrase of eight words that the text holds twice or more; ``n_distinct`` words
    without repeats; ``n_digits`` ASCII digits. All are 0 for null and empty texts.
    """
    data, offsets = text_bytes(texts)
    visible = ~BLANKS[data]
    starts, ends, first = spans(visible, offsets)
    words, text = span_hashes(data, starts, ends), owners(first)

    line_starts, line_ends, first_line = spans(data != LINE_FEED, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    _, seen = repeats(span_hashes(data, line_starts, line_ends), owners(first_line))

    phrases, begins = windows(words, first, PHRASE_WORDS)
    often, _ = repeats(phrases, text[begins])
    change = np.bincount(begins[often], minlength=len(words) + 1)[:len(words) + 1]
    change = change - np.concatenate((np.zeros(PHRASE_WORDS, int), change))[:len(words) + 1]
    repeated = np.cumsum(change)[:len(words)] > 0
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(visible & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_lines": per_text(filled, first_line),
        "n_dup_lines": per_text(filled & seen, first_line),
        "n_repeat_words": per_text(repeated, first),
        "n_distinct": per_text(~repeats(words, text)[1], first),
        "n_digits": per_text((data >= 0x30) & (data <= 0x39), offsets),
    }
