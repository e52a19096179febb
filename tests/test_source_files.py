"""Jobs fed with source files, and exports that give text back unchanged.

All channels, users, lines and figures here are made up for the test."""

from __future__ import annotations
from chatterlens.plans import reports
from chatterlens.sources import results


def test_report_runs_from_text_logs_and_csv_files(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    for c, words in (("c1", "hi Kappa"), ("c2", "so Pog"), ("c3", "well Kappa")):
        lines = [f"[2024-01-01 10:00:0{k}] #{c} user{k}: {words} {k * len(c)}{c}\r\n" for k in range(5)]
        (logs / f"{c}-2024-01-01-0.txt").write_text("".join(lines), newline="")
    (tmp_path / "meta.csv").write_text("Channel,watchtime,Average viewers\nC1,100,10\nC2,250,30\nC3,70,20\n")
    (tmp_path / "emotes.csv").write_text("c1;['Kappa']\nc2;['Pog', 'Kappa']\nc3;['Kappa', 'a', 'b']\n")
    inputs = reports.ReportInputs(str(logs), str(tmp_path / "emotes.csv"), str(tmp_path / "meta.csv"))
    rows = {r.statistic: r for r in reports.run_sentiment_report(spark, inputs, str(tmp_path / "out")).collect()}
    assert {k: r.n for k, r in rows.items()} == {"uniqueness": 5, "activity": 5, "viewers": 3, "emote_count": 3}
    assert rows["viewers"]["corr"] is not None
    messages = spark.read.parquet(str(tmp_path / "out/messages"))
    assert sorted(r.line_no for r in messages.where("channel = 'c1'").collect()) == [1, 2, 3, 4, 5]


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    texts = [" lead", "trail \t", " ", "", None, 'quo"te, \\ and\nbreak']
    df = spark.createDataFrame(list(enumerate(texts)), "line int, message string")
    results.write_csv(df, str(tmp_path / "m"))
    got = [tuple(r) for r in results.read_results_csv(spark, str(tmp_path / "m"), "line int, message string").collect()]
    assert sorted(got) == list(enumerate(texts))
