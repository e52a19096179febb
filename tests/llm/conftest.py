from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents built by the test: nulls, blanks, copies, a long text, white space of all kinds, and columns named like results."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(25, 80)) for _ in range(30)]
    texts = [*base, None, "", " \n\t ", "one", "two words", base[0], base[0], base[1] + " extra", base[2] + "\n" + base[3], sentence(rng, 9000, "ab"), "x y   z\r\n\n é", "same " * 300]
    rows = [(k, text, [None, "en", "fr"][k % 3], [None, "a", "b", "c"][k % 4], None, "clash", "clash") for k, text in enumerate(texts)]
    rows += [(None, base[4], None, None, None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
