"""The command-line entry point runs a job end to end."""

from __future__ import annotations

import tempfile

from chatterlens.__main__ import main


def test_report_job_writes_its_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="chatterlens-cli-") + "/report"
    main(["report", "--tables", sf001, "--out", out])
    for name in ("channels", "users", "emotes", "most_positive_channels", "most_negative_emotes", "correlations"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert spark.read.parquet(f"{out}/correlations").count() == 4
