"""Named jobs over the chat-log archive.  Each takes ``(spark, tables_dir)``,
where ``tables_dir`` holds ``chat_log_lines.parquet``, ``channel_metadata.parquet``,
``emote_lists.parquet`` and ``log_file_arrivals.parquet``, and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir``."""
