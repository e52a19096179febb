"""Text logs, CSV lookups, compaction output and result round trips, each in a
fresh temporary folder.

The log lines, user names, channels and lists here are made up for the test."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import compaction
from chatterlens.sources import results


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="chatterlens-files-")


def test_channel_log_files_are_in_seq_order(spark):
    rows = [(f"hot-2024-01-{d:02d}.txt", n, f"line {d} {n}\r") for d in range(1, 8) for n in range(1, 40)]
    rows += [("cold-2024-01-01.txt", n, f"c {n}") for n in range(1, 5)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(6)
    out = os.path.join(fresh_dir(), "logs")
    compaction.write_channel_logs(lines, out)
    for channel in ("hot", "cold"):
        parts = sorted(glob.glob(os.path.join(out, f"channel={channel}", "part-*")))
        text = "".join(open(p, encoding="utf-8").read() for p in parts).splitlines()
        expected = [r[2].rstrip("\r") for r in sorted(r for r in rows if r[0].startswith(channel + "-"))]
        assert text == expected


def test_results_round_trip_csv_and_json(spark):
    df = spark.createDataFrame(
        [("", 0.1, 2, 3), (None, None, 1, 1), ("a,b\"c\rd", -0.5, 4, 9), ("日本", 1e-300, 0, 0)],
        results.CHANNEL_RESULTS)
    folder = fresh_dir()
    results.write_csv(df, f"{folder}/csv", header=True, with_index=True)
    results.write_json_lines(df, f"{folder}/json")
    back_csv = results.read_results_csv(spark, f"{folder}/csv", results.CHANNEL_RESULTS, has_index=True)
    back_json = results.read_results_json(spark, f"{folder}/json", results.CHANNEL_RESULTS)
    for back in (back_csv, back_json):
        assert back.columns == df.columns
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_lists_are_flattened_for_csv(spark):
    df = spark.createDataFrame([("c", ["a", "b"], 2)], "channel string, emotes array<string>, length int")
    assert results.flatten_lists(df).first()["emotes"] == "a,b"


def test_dense_and_gapped_files_number_in_order(spark):
    rows = [("ch-2024-01-01.txt", n, f"a{n}") for n in (1, 2, 3)]
    rows += [("ch-2024-01-02.txt", n, f"b{n}") for n in (5, 9, 12)]
    rows += [("ch-2024-01-03.txt", n, f"c{n}") for n in (1, 2)]
    rows += [("ch2-2024-01-01.txt", n, f"d{n}") for n in (2, 3)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(3)
    got = sorted((r["channel"], r["seq"], r["value"]) for r in compaction.compact_channel_logs(lines, os.path.join(fresh_dir(), "logs")).collect())
    assert got == [("ch", 1, "a1"), ("ch", 2, "a2"), ("ch", 3, "a3"), ("ch", 4, "b5"), ("ch", 5, "b9"),
                   ("ch", 6, "b12"), ("ch", 7, "c1"), ("ch", 8, "c2"), ("ch2", 1, "d2"), ("ch2", 2, "d3")]


def test_compaction_sorts_the_lines_once(spark):
    rows = [("007-1.txt", 2, "b"), ("007-1.txt", 1, "a\r"), ("-x.txt", 1, ""), ("a=b/c-1.txt", 1, "é")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    logs = compaction.compact_channel_logs(lines, os.path.join(fresh_dir(), "logs"))
    assert sorted(map(tuple, logs.collect())) == [("", 1, ""), ("007", 1, "a"), ("007", 2, "b"), ("a=b/c", 1, "é")]
    plan = logs._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "rangepartitioning" not in plan


def test_channel_logs_are_reported_as_written_and_readable_by_spark(spark):
    """Names and lines are made up for the test."""
    names = ["", "007", "a=b/c", "50%", "é x", "#q?", "{[^]}'\"", "back\\slash:*"]
    rows = [(f"{name}-{day}.txt", n, f"\ufeff{name} {day} {n}") for name in names for day in (1, 2) for n in range(1, 4)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    out = os.path.join(fresh_dir(), "logs")
    files = compaction.write_channel_logs(lines, out)
    assert {r["channel"]: r["n"] for r in files.groupBy("channel").agg(F.sum("lines").alias("n")).collect()} == dict.fromkeys(names, 6)
    found = spark.read.schema("value string, channel string").option("lineSep", "\n").text(out)
    assert {r["channel"]: r["count"] for r in found.groupBy("channel").count().collect()} == {name or None: 6 for name in names}
    want = [(name, 3 * (day - 1) + n, f"\ufeff{name} {day} {n}") for name in names for day in (1, 2) for n in range(1, 4)]
    # The lines come from the files reported, not from a search of all folders.
    logs = compaction.read_channel_logs(files)
    assert sorted(map(tuple, logs.collect())) == sorted(want) and not logs.inputFiles()
    with pytest.raises(FileExistsError):
        compaction.write_channel_logs(lines, out)
