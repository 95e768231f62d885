from __future__ import annotations

import os

import pytest

from flowlane.llm.bpe import read_rank_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def rank_file() -> str:
    return read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, unusual characters, very long."""
    return [None, "", " ", "\n\n", "word", " two  words\t", "ÀÉ ß 漢字 😀", "\x1c\x85\xa0　x", "it's 's 'S",
            "<|endoftext|> 12345", "a" * 5000, "one two three four five six " * 3000, "%%% ### |||",
            "The MIT License, the mit LICENSE and the Apache-License."]
