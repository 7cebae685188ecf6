"""Documents made up for the tests: copies, repeats, odd rows and text in several scripts."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    plain = [sentence(rng, rng.randint(30, 120)) for _ in range(20)]
    passage = sentence(rng, 40)
    rows: dict[int, str | None] = dict(enumerate(plain, 10))
    rows |= {1: None, 2: "", 3: " \n ", 4: "one", 5: "one", 6: "ab " * 200, 7: "x" * 5000}
    for i in range(12):  # copies, near-copies and a passage that many texts share
        words = plain[i].split()
        words[len(words) // 2] = "changed"
        rows |= {100 + i: plain[i], 200 + i: " ".join(words), 300 + i: f"{plain[-1 - i % 3][:90]} {passage} {i}"}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", i, "kept") for i, t in texts.items()]
    # Columns whose names clash with those that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key int, cuts string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
