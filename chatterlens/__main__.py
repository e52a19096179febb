"""Command-line entry point for the batch jobs, for ``spark-submit``:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        -m chatterlens report --tables /data/archive --out /data/reports/2024

Sub-commands: ``report`` (channel, user and emote tables, top lists and
correlations), ``distributions`` (histograms, trend lines and box figures),
``export`` (CSV folders), ``ingest`` (validated messages and quarantine) and
``compact`` (one ordered log folder per channel).  ``--model`` and
``--tokenizer`` switch message scoring from the baseline scorer to an ONNX
sentiment classifier.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatterlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["report", "distributions", "export", "ingest", "compact"])
    parser.add_argument("--tables", help="folder holding the archive tables (Parquet)")
    for name, what in (("logs", "text log files"), ("metadata", "channel statistics CSV"), ("emotes", "emote-list CSV")):
        parser.add_argument(f"--{name}", help=f"{what}, for report, distributions and export without --tables")
    parser.add_argument("--out", required=True, help="output folder for the job's tables")
    parser.add_argument("--model", help="ONNX sentiment classifier (scores messages instead of the baseline)")
    parser.add_argument("--tokenizer", help="tokenizer.json of the classifier")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"chatterlens-{args.job}").getOrCreate()
    from chatterlens.operators import compaction, scoring
    from chatterlens.plans import messages, reports
    from chatterlens.sources import tables

    model = None
    if args.model:
        if not args.tokenizer:
            raise SystemExit("--model needs --tokenizer")
        model = scoring.OnnxSentimentClassifier(args.model, args.tokenizer)
    if args.tables:
        inputs = reports.ReportInputs.from_folder(args.tables)
    elif args.logs and args.metadata and args.emotes and args.job not in ("ingest", "compact"):
        inputs = reports.ReportInputs(args.logs, args.emotes, args.metadata)
    else:
        raise SystemExit("name the inputs with --tables, or with --logs, --metadata and --emotes")
    if args.job == "report":
        reports.run_sentiment_report(spark, inputs, args.out, model=model).show(truncate=False)
    elif args.job == "distributions":
        reports.run_distribution_report(spark, inputs, args.out, model=model).count()
    elif args.job == "export":
        reports.export_tables(spark, inputs, args.out).show(truncate=False)
    elif args.job == "ingest":
        messages.write_ingest(messages.classify_lines(spark, args.tables), args.out)
    elif args.job == "compact":
        compaction.write_channel_logs(tables.chat_log_lines(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
