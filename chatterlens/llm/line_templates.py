"""Drop lines that many documents share, also when they differ in a few fields.

Lines are parsed like log messages, with a tree of fixed depth: the number of tokens, then the
leading tokens, lead to a leaf.  Numbers count as equal from the start.  Within a leaf, a line's
most common tokens at their places are its constants and the rest are variable fields, however
many documents share a field's value.  What remains is the line's template.  A template that
recurs across documents is boilerplate: its lines stay in the first document that has it and
are dropped from all others.  Lines of a few tokens have no fields, not even numbers: they recur
only as they are.

Everything is DataFrame functions.  Equal lines are grouped before their tokens are looked at,
so a line that a third of all documents share is a single row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lines(docs: DataFrame, leading: int, min_tokens: int) -> DataFrame:
    """row, doc_id, line_no, leaf, line_id and line of every line; leaf is null for blank ones.

    Numbers are 0 in lines of min_tokens tokens or more.  Each shorter line has a leaf of its own.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    rows = rows.withColumn("line", F.trim("line"))
    # Tokens end at spaces; counting those is much cheaper than making an array for every line.
    n_tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    rows = rows.withColumn("n_tokens", n_tokens)
    long = F.col("n_tokens") >= min_tokens
    rows = rows.withColumn("line", F.when(long, F.regexp_replace("line", r"[0-9]+", "0")).otherwise(F.col("line")))
    leaf = F.when(long, F.xxhash64("n_tokens", F.substring_index("line", " ", leading))).when(F.col("line").rlike(r"[^\s\p{Z}]"), F.xxhash64("line"))
    return rows.select("row", "doc_id", "line_no", leaf.alias("leaf"), F.xxhash64("line").alias("line_id"), "line")


def recurring_lines(
    docs: DataFrame, min_docs: int = 3, leading: int = 3, min_tokens: int = 4, constant: float = 0.7, together: float = 0.1,
) -> tuple[DataFrame, DataFrame]:
    """All lines (row, doc_id, line_no, leaf, line_id), and the recurring ones' template_id and template by line_id.

    template holds the tokens, with null for a variable field.  A line's constants are the share
    `constant` of its tokens that most documents of the leaf have at their places, and any as
    common as the rarest of these.  They must occur together in the share `together` of the
    documents with that rarest one: common words that meet by chance make no template.  A line
    without such a template is its own, as is the only kind of line in a leaf.
    """
    lines = _lines(docs, leading, min_tokens)
    places = lines.drop("line").checkpoint()
    in_docs = places.where("leaf IS NOT NULL").groupBy("leaf", "line_id", "row").agg(F.lit(1).alias("_one"))
    kinds = in_docs.groupBy("leaf", "line_id").agg(F.count("*").alias("n_docs"))
    leaves = kinds.groupBy("leaf").agg(F.sum("n_docs").alias("leaf_docs"), F.count("*").alias("kinds")).where(F.col("leaf_docs") >= min_docs)
    kinds = kinds.join(leaves, "leaf").select("leaf", "line_id", "n_docs", "kinds")

    texts = lines.where("leaf IS NOT NULL").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = texts.join(kinds, "line_id").withColumn("tokens", F.split("line", " ")).drop("line").checkpoint()
    # Only leaves with several kinds of line have fields to find.
    tokens = texts.where("kinds > 1").select("leaf", "line_id", "n_docs", F.posexplode("tokens").alias("place", "token"))
    common = tokens.groupBy("leaf", "place", "token").agg(F.sum("n_docs").alias("_docs")).where(F.col("_docs") >= min_docs)
    marked = tokens.join(common, ["leaf", "place", "token"], "left")
    entry = F.struct("place", "token", F.coalesce("_docs", F.lit(0)).alias("docs"))
    general = marked.groupBy("leaf", "line_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    by_docs = F.sort_array(F.col("entries.docs"), asc=False)
    general = general.withColumn("rarest", F.get(by_docs, F.greatest(F.ceil(constant * F.size("entries")), F.lit(1)).cast("int") - 1)).where(F.col("rarest") >= min_docs)
    general = general.withColumn("general", F.transform("entries", lambda e: F.when(e["docs"] >= F.col("rarest"), e["token"])))
    # Null fields must count, so each token is hashed as a one-element array.
    general_id = F.xxhash64("leaf", F.transform("general", lambda t: F.coalesce(F.concat(F.lit("="), t), F.lit("*"))))
    general = general.select("line_id", "general", "rarest", general_id.alias("general_id")).checkpoint()
    found = in_docs.join(general.drop("general"), "line_id").groupBy("general_id", "row").agg(F.first("rarest").alias("rarest"))
    shared = found.groupBy("general_id").agg(F.count("*").alias("_docs"), F.first("rarest").alias("rarest"))
    shared = shared.where((F.col("_docs") >= min_docs) & (F.col("_docs") >= together * F.col("rarest"))).select("general_id")
    general = general.join(shared, "general_id").select("line_id", "general_id", "general")
    built = texts.join(general, "line_id", "left").where((F.col("n_docs") >= min_docs) | F.col("general_id").isNotNull())
    return places, built.select("line_id", F.coalesce("general_id", "line_id").alias("template_id"), F.coalesce("general", "tokens").alias("template"))


def drop_recurring_lines(docs: DataFrame, keep_first: bool = True, **options) -> DataFrame:
    """doc_id, text without the dropped lines, n_lines and n_dropped for every row of docs.

    Lines are separated by line feeds.  A template recurs if `min_docs` documents or more have
    it; the one with the smallest doc_id keeps its lines unless keep_first is false.  Lines of
    fewer than `min_tokens` tokens recur only word for word.  Blank lines always stay.  A null
    text stays null, with no lines.  Rows that repeat doc_id and text count as one document and all get its result.
    """
    docs = docs.select("doc_id", "text")
    places, templates = recurring_lines(docs, **options)
    found = places.join(templates.select("line_id", "template_id"), "line_id")
    if keep_first:
        first = found.groupBy("template_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
        found = found.join(first, "template_id").where(F.col("row") != F.col("first.row"))
    dropped = found.select("row", "line_no", F.lit(True).alias("dropped"))
    touched = dropped.select("row").distinct()
    flags = places.select("row", "line_no").join(touched, "row").join(dropped.distinct(), ["row", "line_no"], "left")
    flags = flags.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("line_no", F.coalesce("dropped", F.lit(False)).alias("dropped")))).alias("flags"))
    marked = docs.withColumn("row", F.xxhash64("doc_id", "text")).join(flags, "row", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, k: ~F.get(F.col("flags"), k)["dropped"])
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return marked.select(
        "doc_id", F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("flags", lambda f: f["dropped"])), F.lit(0)).cast("long").alias("n_dropped"),
    )
