"""Parsing raw log lines into messages, strict validation and quarantine.

A log line is ``[yyyy-MM-dd HH:mm:ss] #channel user: message``.  Two parsers
are offered:

* ``parse_chat_lines`` splits at single spaces, as the analysis scripts do,
  and never rejects a line (missing parts become NULL);
* ``validate_chat_lines`` checks the full line shape and a real calendar time,
  for ingestion into a typed messages table with a quarantine for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import baseline_score, first_word, pseudonym, strip_first_cr

# Shape of a well-formed line; the calendar check is done separately.
VALID_LINE = (
    r"(?s)^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] #[^ ]+ [^ ]*[^ :]: .*$"
)


def _parts(value: Column) -> Column:
    return F.split(value, " ", 5)


def parse_chat_lines(lines: DataFrame, first_word_only: bool = False, seed: int = 7) -> DataFrame:
    """Turn ``file_name, line_no, value`` rows into scored messages.

    The value loses its first CR, exactly-empty rows are dropped, and the rest
    is split at single spaces into at most five parts: date (``[`` removed),
    time (``]`` removed), channel (``#`` removed), user (``:`` removed, then
    SHA-224) and message (rest of the line).  With ``first_word_only`` the
    message is only its first word.  ``sentiment`` is the baseline score."""
    value = strip_first_cr(F.col("value"))
    staged = lines.select("file_name", "line_no", value.alias("value")).where(F.col("value") != "")
    parts = _parts(F.col("value"))
    message = F.get(parts, 4)
    if first_word_only:
        message = first_word(message)
    parsed = staged.select(
        "file_name",
        "line_no",
        F.translate(F.get(parts, 0), "[", "").alias("date"),
        F.translate(F.get(parts, 1), "]", "").alias("time"),
        F.translate(F.get(parts, 2), "#", "").alias("channel"),
        pseudonym(F.translate(F.get(parts, 3), ":", "")).alias("user"),
        message.alias("message"),
    )
    return parsed.withColumn("sentiment", baseline_score(F.col("message"), seed))


def user_names(lines: DataFrame) -> DataFrame:
    """Distinct cleaned user names (part 4, ``:`` removed) with their SHA-224
    pseudonym.  Case and Unicode are kept: no normalisation."""
    value = strip_first_cr(F.col("value"))
    names = (
        lines.select(F.translate(F.get(_parts(value), 3), ":", "").alias("user_name"))
        .where(F.col("user_name").isNotNull())
        .distinct()
    )
    return names.select("user_name", pseudonym(F.col("user_name")).alias("user"))


def _stamp(value: Column) -> Column:
    def num(pos: int, length: int) -> Column:
        return F.substring(value, pos, length).try_cast("int")

    second = num(19, 2)
    ts = F.try_make_timestamp_ntz(num(2, 4), num(7, 2), num(10, 2), num(13, 2), num(16, 2), second)
    # make_timestamp turns second 60 into the next minute; a log stamp with
    # second 60 is not a real clock time.
    return F.when(second < 60, ts)


def validate_chat_lines(lines: DataFrame, seed: int = 7) -> DataFrame:
    """Classify every non-empty line (after removing its first CR).

    Returns ``file_name, line_no, value, is_valid, ts, channel, user, message,
    sentiment``; the typed columns mean something only on valid rows.  A line is valid
    when it has the exact shape, a real calendar time, a non-empty channel and
    user without spaces and a user not ending in ':'."""
    value = strip_first_cr(F.col("value"))
    staged = lines.select("file_name", "line_no", value.alias("value")).where(F.col("value") != "")
    v = F.col("value")
    ts = _stamp(v)
    is_valid = v.rlike(VALID_LINE) & ts.isNotNull()
    parts = _parts(v)
    typed = staged.select(
        "file_name",
        "line_no",
        "value",
        is_valid.alias("is_valid"),
        ts.alias("ts"),
        F.substring(F.get(parts, 2), 2, 1 << 30).alias("channel"),
        pseudonym(F.translate(F.get(parts, 3), ":", "")).alias("user"),
        F.get(parts, 4).alias("message"),
    )
    return typed.withColumn("sentiment", baseline_score(F.col("message"), seed))


MESSAGE_COLUMNS = ["file_name", "line_no", "ts", "channel", "user", "message", "sentiment"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value"]


def valid_messages(classified: DataFrame) -> DataFrame:
    return classified.where("is_valid").select(*MESSAGE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


IDENTIFIER_COLUMNS = ("date", "time", "user")


def drop_identifiers(df: DataFrame, cols: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Remove columns that identify when or by whom a message was written, for
    tables that only need channel, text and score."""
    return df.drop(*cols)
