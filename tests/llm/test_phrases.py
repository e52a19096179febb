"""Phrase mining against counts of every phrase, one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from chatterlens.llm.phrases import equal_partitions, phrase_counts, top_phrases

from tests.llm.conftest import DOCS

_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(rows):
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_SMALL)):
            own = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                found[lang or "und"].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    return found


def _top(rows, least, most):
    for lang, counts in _counts(rows).items():
        n = sum(a for p, a in counts.items() if len(p) == 1)
        counts = {p: a for p, a in counts.items() if a >= least}
        inner = Counter()
        for p, a in counts.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        scored = []
        for p, a in counts.items():
            if len(p) > 1 and inner[p] < a:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def _texts(rng, n):
    names = ["New York", "San  Francisco\tBay", "Äpfel und Birnen", "a a a a a a a", "and so on and so on"]
    small = ["the", "of", "And", "im", "É", "é", "x1", "#", "😀"]
    for _ in range(n):
        parts = [rng.choice(names if rng.random() < 0.4 else small) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(rng.randint(0, 60))]
        yield "".join(parts)


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(2)
    rows = [(text, rng.choice(["en", "de", None, "und"])) for text in _texts(rng, 300)] + [(None, "en"), ("", "fr"), ("Only once", "it")]
    rows += [("the very same passage in every text " * 3, "en")] * 40
    docs = spark.createDataFrame([(k % 50, t, lang, None, None, "clash", "clash") for k, (t, lang) in enumerate(rows)], DOCS).repartition(5)
    for least, most in ((20, 2000), (5, 7)):
        got = [tuple(r) for r in top_phrases(docs, least, most).collect()]
        assert len(got) == len(set(got)) and sorted(got) == sorted(_top(rows, least, most)) and len(got) > 10


def test_counts_list_all_words_under_the_empty_phrase(spark, odd_docs, no_docs):
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(odd_docs, least=8).collect()}
    want = {(lang, " ".join(p)): a for lang, counts in _counts(rows).items() for p, a in counts.items() if a >= 8}
    want |= {(lang, ""): sum(a for p, a in counts.items() if len(p) == 1) for lang, counts in _counts(rows).items()}
    assert got == want
    assert top_phrases(no_docs).isEmpty()


def test_partitions_count_common_prefixes():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 6, 3000).astype(np.uint64)
    reach = np.minimum(rng.integers(0, 6, 3000), np.arange(3000)[::-1])
    want = Counter(tuple(keys[i : i + k]) for i in range(3000) for k in range(1, reach[i] + 1))
    got = [(tuple(keys[i : i + k]), n) for part in equal_partitions(keys, reach) for i, k, n in zip(*part, strict=True)]
    assert len(got) == len(want) and dict(got) == want
    assert list(equal_partitions(keys, np.zeros(3000, dtype=np.int64))) == []
