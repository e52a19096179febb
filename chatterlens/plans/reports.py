"""End-to-end report jobs: the sentiment report, the charting numbers, and
CSV / JSON Lines export and reload of the result tables.

Each job runs from one entry point given input paths and an output folder.
The scored messages are written once and every result table is computed from
that copy, so each message is parsed and scored once however many tables are
derived, and lineage is cut at the largest intermediate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import emotes, parse, profiles, ranking, scoring, stats
from chatterlens.plans.users import SAMPLE_FRACTION, SAMPLE_SEED
from chatterlens.session import scratch_path
from chatterlens.sources import lookups, results, tables, text_logs

MESSAGE_TABLE = (
    "file_name string, line_no bigint, date string, time string, channel string, user string, "
    "message string, sentiment double"
)


@dataclass(frozen=True)
class ReportInputs:
    """Where the inputs live: Parquet tables, whose paths end in ``.parquet``, or
    the source files themselves (text logs, metadata CSV, emote-list CSV)."""

    chat_log_lines: str
    emote_lists: str
    channel_metadata: str

    @classmethod
    def from_folder(cls, tables_dir: str) -> "ReportInputs":
        return cls(
            tables.table_path(tables_dir, "chat_log_lines"),
            tables.table_path(tables_dir, "emote_lists"),
            tables.table_path(tables_dir, "channel_metadata"),
        )


_SOURCE_READERS = {
    "chat_log_lines": text_logs.read_chat_logs,
    "emote_lists": lookups.read_emote_lists_csv,
    "channel_metadata": lookups.read_channel_metadata_csv,
}


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    if not path.endswith(".parquet"):
        return _SOURCE_READERS[name](spark, path)
    df = spark.read.schema(tables.SCHEMAS[name]).parquet(path)
    return tables.spread_narrow_scan(df) if name == "chat_log_lines" else df


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_and_store(spark: SparkSession, inputs: ReportInputs, out_dir: str, first_word_only: bool = False,
                    model=None) -> DataFrame:
    """Parse and score every log line once and keep the messages table.  With
    a classifier ``model`` spec, each distinct text is scored once by it
    instead of by the baseline scorer."""
    lines = _read(spark, inputs.chat_log_lines, "chat_log_lines")
    msgs = parse.parse_chat_lines(lines, first_word_only=first_word_only)
    if model is not None:
        msgs = scoring.rescore_messages(msgs, model)
    return _save(msgs, f"{out_dir}/messages")


def run_sentiment_report(spark: SparkSession, inputs: ReportInputs, out_dir: str, top: int = 10,
                         top_users: int = 20, model=None, watchtime: bool = False) -> DataFrame:
    """Write the channel, user and emote tables and their five top lists under
    ``out_dir``; return the four correlations (uniqueness, activity, viewers,
    emote count with metadata) as ``statistic, corr, n``, and that of watch
    time if ``watchtime`` is set."""
    msgs = score_and_store(spark, inputs, out_dir, model=model)
    lists = emotes.parse_emote_lists(_read(spark, inputs.emote_lists, "emote_lists"))
    meta = profiles.normalize_metadata(_read(spark, inputs.channel_metadata, "channel_metadata"))

    channels = _save(profiles.channel_stats(msgs), f"{out_dir}/channels")
    users = _save(profiles.user_stats(msgs), f"{out_dir}/users")
    emote_table = _save(emotes.count_emote_use(msgs, lists, ["emote"]), f"{out_dir}/emotes")

    tops = {
        "most_positive_channels": ranking.top_k(channels, ranking.sentiment_order("channel", True), top),
        "most_negative_channels": ranking.top_k(channels, ranking.sentiment_order("channel", False), top),
        "most_active_users": ranking.top_k(users, [F.desc("total_messages"), F.asc("user")], top_users),
        "most_positive_emotes": ranking.top_k(emote_table, ranking.sentiment_order("emote", True), top),
        "most_negative_emotes": ranking.top_k(emote_table, ranking.sentiment_order("emote", False), top),
    }
    for name, df in tops.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with_meta = profiles.attach_metadata(channels, meta)
    audience = profiles.attach_emote_counts(with_meta, lists)
    parts = [
        ("uniqueness", stats.pearson(users, "uniqueness", "avg_sentiment")),
        ("activity", stats.pearson(users, "total_messages", "avg_sentiment")),
        ("viewers", stats.pearson(with_meta, "average_viewers", "avg_sentiment")),
        ("emote_count", stats.pearson(audience, "length", "avg_sentiment")),
    ]
    if watchtime:
        parts.append(("watchtime", stats.pearson(with_meta, "watch_time", "avg_sentiment")))
    out = None
    for label, df in parts:
        row = df.select(F.lit(label).alias("statistic"), "corr", "n")
        out = row if out is None else out.unionByName(row)
    return _save(out, f"{out_dir}/correlations")


def chat_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report job over the archive tables, writing to a fresh folder."""
    return run_sentiment_report(spark, ReportInputs.from_folder(tables_dir), scratch_path(spark, "report"))


def run_distribution_report(spark: SparkSession, inputs: ReportInputs, out_dir: str, model=None) -> DataFrame:
    """Write both sentiment histograms, the two trend lines over the user sample
    and its box statistics and outlier rows; return the histograms as
    ``subject, bin, lo, hi, count`` (emote bins first, then channel bins)."""
    msgs = score_and_store(spark, inputs, out_dir, model=model)
    lists = emotes.parse_emote_lists(_read(spark, inputs.emote_lists, "emote_lists"))
    emote_table = emotes.count_emote_use(msgs, lists, ["emote"])
    channels = profiles.channel_stats(msgs)
    users = _save(profiles.user_stats(msgs), f"{out_dir}/users")
    sample = _save(stats.sample_by_hash(users, "user", SAMPLE_FRACTION, SAMPLE_SEED), f"{out_dir}/user_sample")

    emote_hist = _save(stats.histogram(emote_table, "avg_sentiment"), f"{out_dir}/emote_histogram")
    channel_hist = _save(stats.histogram(channels, "avg_sentiment"), f"{out_dir}/channel_histogram")
    stats.trend_line(sample, "avg_sentiment", "uniqueness").write.mode("overwrite").parquet(f"{out_dir}/uniqueness_trend")
    stats.trend_line(sample, "avg_sentiment", "total_messages").write.mode("overwrite").parquet(f"{out_dir}/activity_trend")
    stats.box_stats(sample, "total_messages").write.mode("overwrite").parquet(f"{out_dir}/activity_box_stats")
    stats.outliers(sample, "total_messages").write.mode("overwrite").parquet(f"{out_dir}/activity_outliers")

    return emote_hist.select(F.lit("emote").alias("subject"), "*").unionByName(
        channel_hist.select(F.lit("channel").alias("subject"), "*")
    )


def sentiment_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_distribution_report(spark, ReportInputs.from_folder(tables_dir), scratch_path(spark, "distributions"))


def export_tables(spark: SparkSession, inputs: ReportInputs, out_dir: str) -> DataFrame:
    """Write seven result tables as CSV folders with a header (lists joined by
    ','), replacing earlier contents; return rows written per folder, counted
    by reading each folder back."""
    msgs = score_and_store(spark, inputs, f"{out_dir}/_work")
    lists = emotes.parse_emote_lists(_read(spark, inputs.emote_lists, "emote_lists"))
    meta = profiles.normalize_metadata(_read(spark, inputs.channel_metadata, "channel_metadata"))
    outputs = {
        "messages": msgs,
        "matches": emotes.find_emotes(msgs, lists),
        "emotes": emotes.count_emote_use(msgs, lists, ["emote"]),
        "metadata": meta,
        "emote_lists": lists,
        "users": profiles.user_stats(msgs),
        "channels": profiles.channel_stats(msgs),
    }
    counts = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        results.write_csv(df, path, header=True)
        flat = results.flatten_lists(df)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in flat.schema.fields)
        back = results.read_results_csv(spark, path, schema)
        counts.append(back.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def export_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_tables(spark, ReportInputs.from_folder(tables_dir), scratch_path(spark, "export"))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def reload_tables(spark: SparkSession, inputs: ReportInputs, out_dir: str) -> DataFrame:
    """Export channel, user and emote results as indexed CSV and as JSON Lines,
    read each back with declared types (dropping the index), and report rows
    read and whether they equal what was written."""
    msgs = score_and_store(spark, inputs, f"{out_dir}/_work")
    lists = emotes.parse_emote_lists(_read(spark, inputs.emote_lists, "emote_lists"))
    sources = {
        "channels": (_save(profiles.channel_stats(msgs), f"{out_dir}/_work/channels"), results.CHANNEL_RESULTS),
        "users": (_save(profiles.user_stats(msgs), f"{out_dir}/_work/users"), results.USER_RESULTS),
        "emotes": (_save(emotes.count_emote_use(msgs, lists, ["emote"]), f"{out_dir}/_work/emotes"),
                   results.EMOTE_RESULTS),
    }
    rows = []
    for name, (df, schema) in sources.items():
        csv_path, json_path = f"{out_dir}/{name}_csv", f"{out_dir}/{name}_json"
        results.write_csv(df, csv_path, header=True, with_index=True)
        results.write_json_lines(df, json_path)
        for fmt, back in (
            ("csv", results.read_results_csv(spark, csv_path, schema, has_index=True)),
            ("json", results.read_results_json(spark, json_path, schema)),
        ):
            rows.append((name, fmt, back.count(), _same_rows(df, back)))
    return spark.createDataFrame(rows, "table_name string, format string, rows_read bigint, equal boolean")


def reload_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reload_tables(spark, ReportInputs.from_folder(tables_dir), scratch_path(spark, "reload"))


def share_tables(spark: SparkSession, inputs: ReportInputs, out_dir: str) -> DataFrame:
    """Write ``messages`` (channel, text, score) and ``users`` (profiles) without
    user digests, dates, times, file names and line numbers; return the messages.

    ``out_dir`` holds nothing else, so the whole folder can be passed on.  Names
    that people write inside their messages stay."""
    msgs = parse.parse_chat_lines(_read(spark, inputs.chat_log_lines, "chat_log_lines"))
    profiled = parse.drop_identifiers(profiles.user_stats(msgs))
    profiled.write.mode("overwrite").parquet(f"{out_dir}/users")
    shared = parse.drop_identifiers(msgs, (*parse.IDENTIFIER_COLUMNS, "file_name", "line_no"))
    return _save(shared, f"{out_dir}/messages")


def share_deidentified_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_tables(spark, ReportInputs.from_folder(tables_dir), scratch_path(spark, "shared"))


def convert_saved_results(spark: SparkSession, saved_dir: str, out_dir: str) -> DataFrame:
    """Turn the JSON Lines results ``emotes``, ``channels`` and ``users`` of
    ``saved_dir`` into CSV folders for charting: emotes and channels ranked from
    most to least positive, users without their digest.

    Returns ``table_name, rank, name, avg_sentiment`` of emotes and channels.  The
    mean may be saved as ``avg_sentiment`` or ``avg(sentiment)``."""
    users = results.read_results_json(spark, f"{saved_dir}/users", results.USER_RESULTS)
    results.write_csv(parse.drop_identifiers(users), f"{out_dir}/users")
    out = None
    for name, key, schema in (("emotes", "emote", results.EMOTE_RESULTS), ("channels", "channel", results.CHANNEL_RESULTS)):
        ranked = ranking.rank_by_sentiment(results.read_results_json(spark, f"{saved_dir}/{name}", schema), key)
        results.write_csv(ranked, f"{out_dir}/{name}")
        rows = ranked.select(F.lit(name).alias("table_name"), "rank", F.col(key).alias("name"), "avg_sentiment")
        out = rows if out is None else out.unionByName(rows)
    return out
