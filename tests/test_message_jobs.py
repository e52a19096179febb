"""Parsing and ingestion jobs over the full test tables."""

from __future__ import annotations

import hashlib

import pytest

from chatterlens.plans import messages, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

PARSED_SQL = "WITH " + reference_sql.PARSED_MESSAGES + r"""
SELECT file_name, line_no, date, time, channel, user_name, message, sentiment,
       first_word, first_word_sentiment FROM scored"""

COLS = ["file_name", "line_no", "date", "time", "channel", "user", "message", "sentiment"]


def sha(name):
    return None if name is None else hashlib.sha224(name.encode("utf-8")).hexdigest()


@pytest.fixture(params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reference(tables_dir):
    _, rows = duckdb_rows(tables_dir, PARSED_SQL)
    return rows


def test_parse_chat_lines(spark, tables_dir, reference):
    expected = [(*r[:5], sha(r[5]), r[6], r[7]) for r in reference]
    assert_same_rows(messages.parse_chat_lines(spark, tables_dir), COLS, expected)


def test_parse_chat_lines_first_word(spark, tables_dir, reference):
    expected = [(*r[:5], sha(r[5]), r[8], r[9]) for r in reference]
    assert_same_rows(messages.parse_chat_lines_first_word(spark, tables_dir), COLS, expected)


def test_ingest_partitions_non_empty_lines(spark, tables_dir, reference):
    ingested = messages.ingest_chat_logs(spark, tables_dir)
    quarantined = messages.quarantined_chat_lines(spark, tables_dir)
    assert ingested.count() + quarantined.count() == len(reference)
    assert ingested.join(quarantined, ["file_name", "line_no"]).count() == 0
    assert ingested.select("file_name", "line_no").distinct().count() == ingested.count()
    parsed = messages.parse_chat_lines(spark, tables_dir).select("file_name", "line_no", "user", "message", "sentiment")
    same = ingested.join(parsed, ["file_name", "line_no", "user", "message", "sentiment"]).count()
    assert same == ingested.count()


def test_compact_channel_logs_laws(spark, tables_dir):
    from pyspark.sql import functions as F

    out = messages.compact_channel_logs(spark, tables_dir)
    per = out.groupBy("channel").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                     F.countDistinct("seq").alias("d"))
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_ingest_writes_both_tables_in_one_pass(spark, tables_dir, tmp_path):
    out = str(tmp_path / "ingested")
    messages.write_ingest(messages.classify_lines(spark, tables_dir), out)
    assert sorted(p.name for p in (tmp_path / "ingested").iterdir() if p.is_dir()) == ["kind=messages", "kind=quarantine"]
    quarantined = messages.read_quarantine(spark, out)
    expected = messages.quarantined_chat_lines(spark, tables_dir)
    assert quarantined.columns == expected.columns
    assert quarantined.exceptAll(expected).isEmpty() and quarantined.count() == expected.count()
    nothing = str(tmp_path / "nothing")
    messages.write_ingest(messages.classify_lines(spark, tables_dir).limit(0), nothing)
    assert messages.read_messages(spark, nothing).isEmpty() and messages.read_quarantine(spark, nothing).isEmpty()
