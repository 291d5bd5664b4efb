"""Small documents for the corpus operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long, marks string, kind string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd rows, copies, near copies and shared passages."""
    rng = random.Random(5)
    shared, long_text = sentence(rng, 60), sentence(rng, 9000)
    near = sentence(rng, 400)
    odd = [None, "", " \n\t ", "one", "Two words", "x" * 5000, " é  ß", "a|b | c", "<|endoftext|> said <|end|>"]
    rest = [f"{sentence(rng, 50)}\n{shared} {sentence(rng, 20)}", f"{shared}", long_text, near, near, near + " end"]
    return odd + rest + ["again and again " * 40, *(sentence(rng, n) for n in (34, 35, 36, 300))]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, None, len(t or ""), 1, "m", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
