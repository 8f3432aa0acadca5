from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULLs, empty and long texts, copies, repeated rows, and columns named like the library's own."""
    base, long = prose(1, 40), prose(2, 30_000)
    texts = [base, base, base.upper(), base + " tail", prose(3, 40), "one two", "One  two", "", None, " \t\n", long, long + " x", "é ß 漢字", "!!! ***", base]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, 1.0, "x") for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(4, 12), None, None, 0, 0.0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, score double, node string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
