"""The stages from raw documents to token files, each on odd rows, and the order they write in."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatterlens.llm import mixing

from tests.llm.conftest import DOCS, sentence

#: Columns with the names that the stages use for their own ones.
CLASHING = ["own", "doc", "key", "row", "place", "_row", "_time", "_doc", "part", "source_no", "size"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels that trust all documents but one in seven, and a benchmark with one item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 7 > 0), 0) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, sentence(random.Random(77), 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _stored(docs, folder):
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("own value"))
    docs.write.parquet(str(folder))
    return docs.sparkSession.read.parquet(str(folder))


@pytest.mark.parametrize("k", range(4))
def test_stages_keep_columns_and_take_odd_rows(spark, odd_docs, no_docs, tables, tmp_path, k):
    docs = _stored(odd_docs, tmp_path / "odd")
    kept = corpus_pipeline.STAGES[k][1](spark, docs, tables)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert rows and set(rows) <= set(docs.collect())
    none = corpus_pipeline.STAGES[k][1](spark, _stored(no_docs, tmp_path / "none"), tables)
    assert none.columns == docs.columns and none.isEmpty()


def test_documents_without_id_are_judged_by_their_own_text(spark, tables, tmp_path):
    rng = random.Random(6)
    item = sentence(random.Random(77), 30)
    clean = [sentence(rng, 40) for _ in range(3)]
    rows = [(None, clean[0]), (None, f"{clean[1]} {item}"), (5, clean[1]), (5, item), (6, None)]
    docs = _stored(spark.createDataFrame([(*r, "en", "a", None, None, None) for r in rows], DOCS.replace(", row string", ", rank string")), tmp_path / "docs")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, tables)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean[0]), (5, clean[1]), (6, None)}

    phrases = [sentence(rng, 6) for _ in range(40)]
    good = [" ".join(rng.choice(phrases) for _ in range(12)) for _ in range(400)]
    rows = [*enumerate(good), (None, good[0]), (None, sentence(rng, 60, "QRSTUV"))]
    docs = _stored(spark.createDataFrame([(*r, "en", "a", None, None, None) for r in rows], DOCS.replace(", row string", ", rank string")), tmp_path / "good")
    kept = corpus_pipeline.reject_low_quality(spark, docs, tables)
    assert [r.text for r in kept.where("doc_id IS NULL").collect()] == [good[0]]


def test_tokens_are_written_in_the_order_of_the_mix(spark, tables, tmp_path):
    rng = random.Random(12)
    rows = [(k, sentence(rng, rng.randint(20, 200)), "en", "abcd"[min(3, rng.randrange(8))], None, None, None) for k in range(3000)]
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len(r[1].split()) for r in rows}
    docs = spark.createDataFrame(rows, DOCS)
    corpus_pipeline.mix_sources(spark, docs, tables).write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    written = [r.doc_id for r in corpus_pipeline.write_tokens(spark, stored, tables).orderBy("start").collect()]
    taken = {r.doc_id: r for r in mixing.words_taken(docs).collect()}
    assert Counter(written) == {k: n for k, r in taken.items() if (n := int(r.taken / r["size"] + 0.5))}
    first = list(dict.fromkeys(written))
    assert first == sorted(first, key=lambda k: taken[k].first_place)

    # Every tenth of the tokens has the shares of the whole.
    total = sum(r["size"] for r in taken.values())
    share = {source[k]: r.target / total for k, r in taken.items()}
    for a in range(0, len(written), len(written) // 10 + 1):
        part = written[a : a + len(written) // 10 + 1]
        words = sum(size[k] for k in part)
        for name, want in share.items():
            assert abs(sum(size[k] for k in part if source[k] == name) / words - want) < 0.15
