"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder of public vocabulary files")
    return folder


#: Made up for the tests: special tokens, odd white space, symbols and scripts that encoders treat differently.
ODD_TEXTS = [
    "", " ", "\n \n", "a", "<|endoftext|>", "a<|startoftext|>b c<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> x",
    "don't we'll 'twas 'LL 're", "ΑΣ ΣΑΣ İstanbul", "x\x1cy\x85z  w", "é ́a", "12½Ⅷ ٣", "\x00�😀👍🏽",
    "日本語テキスト", "a\n \nb   c\t d \n", "a   b", "z" * 500, "the quick brown" * 30, "ends with space ",
]


def words(seed: int, count: int, distinct: int = 400) -> str:
    """Random words of a small made-up language."""
    pick = random.Random(seed)
    known = ["".join(random.Random(i).choices("abdeghiklmnoprstuvé", k=2 + i % 7)) for i in range(distinct)]
    return " ".join(pick.choice(known) for _ in range(count))
