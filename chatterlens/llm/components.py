"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of edges (a, b, numbers of one type).

    Alternates the large-star and small-star steps: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  Edges end as stars around each component's
    smallest node after about log(n) turns.  Each turn is a checkpoint, so a lost executor costs
    one turn at most.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = ordered.unionAll(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        turned = small.where("a <> b").distinct().checkpoint()
        if turned.exceptAll(ordered).isEmpty():
            stars = turned.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionAll(stars.select("component", "component").distinct().toDF("node", "component"))
        ordered = turned
