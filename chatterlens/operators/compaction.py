"""Compaction of daily log files into one log per channel.

The channel of a file is its name up to the first '-' (exact text, so channel
``foo`` never takes the files of ``foobar``).  Line order is file name, then
line number.

The lines are sorted once, by ranges spread over all tasks, and written as a
folder of part files per channel; each part holds a contiguous range, so reading
a channel's parts in name order gives its lines in order, however large the
channel.  Positions are not computed beside the sort: they are those of the
lines in the files written.

An archive has very many channels, most of them small.  Each task therefore
writes its files one after the other and reports them, so that nobody has to
move them, or search the folders for them, afterwards.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions import strip_first_cr
from chatterlens.session import checkpoint_root
from chatterlens.sources.stores import open_store

ORDER = ["channel", "file_name", "line_no"]
PARTS = "channel string, path string, part int, lines long"
#: Text of a log that is read at a time.
_BYTES = 4 << 20
#: Characters that Spark expects as %XX in the name of a folder that stands for a value.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def channel_of_file(file_name) -> F.Column:
    return F.substring_index(file_name, "-", 1)


def channel_lines(lines: DataFrame) -> DataFrame:
    """``channel, file_name, line_no, value`` with the first CR removed."""
    return lines.select(
        channel_of_file(F.col("file_name")).alias("channel"),
        "file_name",
        "line_no",
        strip_first_cr(F.col("value")).alias("value"),
    )


def _folder(channel: str) -> str:
    """The folder of a channel's log, which Spark reads back as column ``channel``."""
    return "channel=" + (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", channel) or "__HIVE_DEFAULT_PARTITION__")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Lines of one channel that follow each other in a batch."""
    for batch in batches:
        values, runs = batch.column("value").cast(pa.binary()), pc.run_end_encode(batch.column("channel"))
        at = 0
        for channel, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield channel, values[at:end].to_pylist()
            at = end


def write_channel_logs(lines: DataFrame, out_path: str) -> DataFrame:
    """Write one text log folder per channel (``channel=<name>/part-*``), lines
    in file then line order, to a new folder, and return the list of files.
    Input files are never touched."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(out_path)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    store, name = open_store(root)
    if store.get_file_info(name).type.name != "NotFound":
        raise FileExistsError(f"{out_path} exists already")
    store.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name = open_store(root)
        task, found = TaskContext.get(), []
        part = task.partitionId()
        for channel, runs in groupby(_runs(batches), itemgetter(0)):
            path = f"{_folder(channel)}/part-{part:05d}.txt"
            # A log gets its name when it is whole; a task that runs again writes the same logs again.
            unfinished = f"{name}/{_folder(channel)}/_{part:05d}-{task.taskAttemptId()}"
            store.create_dir(f"{name}/{_folder(channel)}")
            n = 0
            with store.open_output_stream(unfinished) as out:
                for _, values in runs:
                    text = b"\n".join(values) + b"\n"
                    out.write(text)
                    n += text.count(b"\n")
            store.move(unfinished, f"{name}/{path}")
            found.append((channel, path, part, n))
        if found:
            types = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["channel", "path", "part", "lines"])

    staged = channel_lines(lines)
    ordered = staged.repartitionByRange(*[F.col(c) for c in ORDER]).sortWithinPartitions(*ORDER)
    text = ordered.select(F.coalesce("channel", F.lit("")).alias("channel"), F.coalesce("value", F.lit("")).alias("value"))
    written = text.mapInArrow(write, PARTS).checkpoint()
    store.open_output_stream(f"{name}/_SUCCESS").close()
    return written.withColumn("path", F.concat(F.lit(f"{root}/"), "path"))


def read_channel_logs(files: DataFrame) -> DataFrame:
    """``channel, seq, value`` of written channel logs: each line with its 1-based
    position in its channel's log."""
    earlier = Window.partitionBy("channel").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("channel", "path", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    # By number, as Spark would join partitions that hold no more than a few names.
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for channel, path, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = open_store(path)
                with io.BufferedReader(store.open_input_stream(name)) as log:
                    while values := log.readlines(_BYTES):
                        text = pa.array([v[:-1] for v in values], pa.binary()).cast(pa.string(), safe=False)
                        yield pa.record_batch([pa.repeat(channel, len(text)), pa.array(range(at + 1, at + 1 + len(text)), pa.int64()), text], names=["channel", "seq", "value"])
                        at += len(text)

    return placed.repartition(n, "path").checkpoint().mapInArrow(read, "channel string, seq long, value string")


def compact_channel_logs(lines: DataFrame, out_path: str) -> DataFrame:
    """Write the channel logs and return them as written: every input line with
    its position in its channel's merged log and the first CR removed."""
    return read_channel_logs(write_channel_logs(lines, out_path))
