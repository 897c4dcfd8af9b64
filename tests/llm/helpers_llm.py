"""Made-up rows and reference encodings shared by the tests."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, ids string"


def odd_documents(n=120, seed=3):
    """Invented texts of many lengths, with odd white space, marks and repeats."""
    rng = random.Random(seed)
    marks = ["the", "Straße", "don't", "I'LL", "x1", "\n\n", "  ", "\t", " ", "\x1f", "é", "́", "日本語", "😀", "...", "<|endoftext|>", "a,b"]
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(300)] + marks
    rows = [(i, " ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 6000 + 1)), "x") for i in range(n)]
    rows += [(n, None, None), (n + 1, "", "x"), (n + 2, " ", "x"), (None, "no id here", "x"), rows[5], rows[5]]
    rng.shuffle(rows)
    return rows


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids
