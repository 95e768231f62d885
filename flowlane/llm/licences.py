"""Find licences in texts with a positional index of licence templates.

Templates are licence notices and the sentences by which files refer to a licence. The index
keeps, for every word, the templates and positions where it stands. A template counts only if
its mandatory phrase stands in the text. The text's licence words are then looked up, the
rarest in the whole corpus first. Each occurrence lines the template up with the text, and the
share of the template's words that stand there in order is its score; up to ``SLACK`` words may
be added or missing on the way. A template is looked up until its remaining words could not
line up any better, so its best place is always found, whatever else the text quotes.

Letters A to Z match in either case. Null and empty texts have no words, no labels and
score 0. Repeated rows are scanned each; further columns pass through, except those named like
a result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import add_text_columns, map_batches, text_bytes, text_slices
from flowlane.llm.hashing import LOWER, owners, span_hashes, spans

# Digits, lower-case letters and every byte of a non-ASCII character.
WORD_BYTES = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 256)])

# Phrases that name a licence by themselves.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Licence notices, and sentences that refer to a licence: label, mandatory phrase, text.
TEMPLATES = [
    ("mit", "mit license", "released under the MIT License"),
    ("mit", "permission is hereby granted", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction"""),
    ("mit", "permission is hereby granted", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("apache", "apache license", "licensed under the Apache License, Version 2.0"),
    ("apache", "apache license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License."""),
    ("gpl", "general public license", "licensed under the GNU General Public License, version 3"),
    ("gpl", "general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation"""),
    ("gpl", "general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of
        the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU General Public License for more details."""),
    ("lgpl", "lesser general public license", """
        under the terms of the GNU Lesser General Public License as published by the Free Software
        Foundation"""),
    ("bsd", "redistribution and use in source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    ("bsd", "redistribution and use in source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""),
    ("mpl", "mozilla public license", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/."""),
    ("isc", "distribute this software for any purpose with or without fee", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted"""),
    ("isc", "distribute this software for any purpose with or without fee", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("cc-by", "creative commons attribution", """
        This work is licensed under a Creative Commons Attribution 4.0 International License"""),
]
LEAST_SCORE = 0.7
# Words that may be added to or missing from a notice before its rest no longer counts.
SLACK = 4


def words_of(text: str) -> list[str]:
    """The words of a template or phrase, as the scan sees them."""
    return re.findall("[0-9a-z]+", text.lower())


def vocabulary() -> list[str]:
    """Every word of a template or phrase."""
    texts = [*PHRASES, *(part for _, *parts in TEMPLATES for part in parts)]
    return sorted({word for text in texts for word in words_of(text)})


def word_numbers(texts: pa.Array, known: np.ndarray, numbers: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number in the vocabulary (-1: not in it), and each text's first word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = spans(WORD_BYTES[data], offsets)
    hashes = span_hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, numbers[at], -1), first


def hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes in order, and the number of the word that each belongs to."""
    data, offsets = text_bytes(pa.array(words))
    hashes = span_hashes(data, offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    return hashes[order], order


def document_frequencies(df: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many texts of the corpus each licence word stands."""
    words = vocabulary()
    known, numbers = hashed(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, first = word_numbers(part.column(0), known, numbers)
                pairs = np.unique((owners(first) * len(words) + found)[found >= 0])
                total += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total)], ["word", "n"])

    rows = df.select(F.col(text).alias("text")).transform(map_batches, count, "word string, n long")
    return {row[0]: row[1] for row in rows.groupBy("word").agg(F.sum("n")).collect()}


class LicenceIndex:
    """Postings of all templates: for each word, the positions in each template where it stands."""

    def __init__(self, frequencies: dict[str, int]):
        self.words = vocabulary()
        self.known, self.numbers = hashed(self.words)
        number = {word: i for i, word in enumerate(self.words)}
        self.frequency = np.array([frequencies.get(word, 0) for word in self.words])
        self.phrases = {phrase: np.array([number[w] for w in phrase.split()])
                        for phrase in [*PHRASES, *(p for _, p, _ in TEMPLATES)]}
        self.templates = [np.array([number[w] for w in words_of(text)]) for _, _, text in TEMPLATES]
        self.postings: list[dict[int, list[int]]] = [{} for _ in self.templates]
        for postings, template in zip(self.postings, self.templates):
            for position, word in enumerate(template.tolist()):
                postings.setdefault(word, []).append(position)

    def places(self, found: np.ndarray, first: np.ndarray, phrase: str) -> np.ndarray:
        """Where the phrase's words stand in a row, found by its rarest word."""
        words = self.phrases[phrase]
        rarest = int(np.argmin(self.frequency[words]))
        starts = np.flatnonzero(found == words[rarest]) - rarest
        text = np.searchsorted(first, starts + rarest, "right") - 1
        starts = starts[(starts >= first[text]) & (starts + len(words) <= first[text + 1])]
        for i, word in enumerate(words):
            starts = starts[found[starts + i] == word]
        return starts

    def best_match(self, found: np.ndarray, phrases: set[str]) -> tuple[set[str], float]:
        """Labels of the templates that a text holds, and the best template's score."""
        present = np.unique(found[found >= 0])
        rarest_first = present[np.argsort(self.frequency[present], kind="stable")].tolist()
        labels, score = set(), 0.0
        for t, (label, phrase, _) in enumerate(TEMPLATES):
            if phrase not in phrases:
                continue
            size = len(self.templates[t])
            # Fewer matches would neither add a label nor raise the score.
            least = int(score * size) + 1
            if label not in labels:
                least = min(least, math.ceil(LEAST_SCORE * size))
            share = self.most_in_order(found, t, rarest_first, least) / size
            score = max(score, share)
            labels |= {label} if share >= LEAST_SCORE else set()
        return labels, score

    def most_in_order(self, found: np.ndarray, t: int, rarest_first: list[int], least: int) -> int:
        """The most words of template ``t`` that stand in order at one place of the text; 0 if
        fewer than ``least``."""
        template, postings = self.templates[t], self.postings[t]
        words = [word for word in rarest_first if word in postings]
        rest = sum(len(postings[word]) for word in words)
        if rest < least:
            return 0
        padded = np.pad(found, len(template) + 2 * SLACK + 1, constant_values=-1)
        places = {word: np.flatnonzero(padded == word) for word in words}
        # No way through the text near a start can match more than all starts beside it together.
        starts = np.concatenate([places[word] - i for word in words for i in postings[word]])
        matches = np.cumsum(np.bincount(starts, minlength=len(padded)))
        beside = np.arange(-SLACK, SLACK + 1)
        best = 0
        for word in words:
            for position in postings[word]:
                if rest < least:
                    return best
                near = np.unique((places[word] - position)[:, None] + beside)
                near = near[matches[near + SLACK] - matches[near - SLACK - 1] >= least]
                if len(near):
                    most = int(matches_in_order(padded, near, template).max())
                    if most >= least:
                        best, least = most, most + 1
                rest -= 1
        return best


def matches_in_order(padded: np.ndarray, starts: np.ndarray, template: np.ndarray) -> np.ndarray:
    """For each start, the most template words that stand in order from there on, while text and
    template are never more than ``SLACK`` words apart."""
    shifts = np.arange(-SLACK, SLACK + 1)
    best = np.zeros((len(starts), len(shifts)), np.int64)
    for i, word in enumerate(template.tolist()):
        taken = best + (padded[starts[:, None] + i + shifts] == word)
        # A missing template word moves the text's place back by one, an added word forward.
        taken[:, :-1] = np.maximum(taken[:, :-1], best[:, 1:])
        best = np.maximum.accumulate(taken, axis=1)
    return best.max(axis=1)


def scan_licences(df: DataFrame, frequencies: dict[str, int], text: str = "text") -> DataFrame:
    """Add to each text:

    ``n_words``; ``n_base``, the places where a licence is named, and the first and last
    of them (``first_word``, ``last_word``, in words from 0); ``base_labels`` of the licences
    named; ``labels``, those and the ones whose templates match; ``score`` of the best match.
    """

    def make():
        index = LicenceIndex(frequencies)

        def scan(texts: pa.Array) -> list[pa.Array]:
            found, first = word_numbers(texts, index.known, index.numbers)
            named: dict[int, list[tuple[int, str]]] = {}
            for phrase in index.phrases:
                places = index.places(found, first, phrase)
                for text_number, place in zip((np.searchsorted(first, places, "right") - 1).tolist(),
                                              places.tolist()):
                    named.setdefault(text_number, []).append((place - int(first[text_number]), phrase))
            rows = [(0, None, None, "", "", 0.0)] * len(texts)
            for i, places in named.items():
                base = [(place, phrase) for place, phrase in places if phrase in PHRASES]
                own = {PHRASES[phrase] for _, phrase in base}
                more, score = index.best_match(found[first[i]:first[i + 1]], {p for _, p in places})
                rows[i] = (len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                           ",".join(sorted(own)), ",".join(sorted(own | more)), score)
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(np.diff(first), pa.int64())] + [
                pa.array([row[c] for row in rows], t) for c, t in enumerate(types)]

        return scan

    return add_text_columns(df, text, "n_words long, n_base long, first_word long, last_word long, "
                                      "base_labels string, labels string, score double", make)
