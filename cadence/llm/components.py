"""Connected components of a link table, by distributed joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every id is linked with one smaller id that has no smaller one itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("smaller")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("smaller")))).alias("end"))
    open_ids = ends.groupBy("end.id").agg(F.sum("end.smaller").alias("smaller"), F.count("*").alias("links")).where(
        "smaller > 1 or smaller = 1 and links > 1")
    return open_ids.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (``a``, ``b``); a component is
    named after its smallest id.

    Each step points ids at the smallest id among their neighbours, first from
    above and then from below, until every id points at its component's smallest
    one. The steps grow with the logarithm of the longest chain of links, and no
    step gathers the neighbours of an id.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        down = both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = stored(down.distinct(), "links")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        up = down.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        edges = stored(up.select("link.a", "link.b").where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
