"""Mix document sources to target weights with a hash threshold per source.

A source below its target is repeated whole and then topped up with part of its
documents; one above its target gives part of them. The part is every document
whose hash lies under the source's threshold, so a larger target keeps what a
smaller one took, and nothing is sorted. Where a long document at the threshold leaves
a gap, later documents that still fit fill it in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored, unused

LEVEL_BITS = 12
LEVELS = 5                      # 60 bits of the hash tell documents apart
CLOSE = 0.005                   # a gap of this share of the target is left
HASHES = 1 << LEVEL_BITS * LEVELS
STRETCHES = "array<struct<start:bigint,end:bigint,longest:bigint>>"
WORD = r"[^\x20\x09-\x0D]+"
RESULTS = ("size", "source_size", "target", "copies", "taken")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, no share above ``most_repeats`` times
    its size; what is cut off is shared again among the others."""
    targets, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        total = sum(weights[i] for i in open_ones)
        share = {i: left * weights[i] / total for i in open_ones}
        full = {i for i in open_ones if share[i] > most_repeats * sizes[i]}
        for i in full or open_ones:
            targets[i] = float(most_repeats * sizes[i]) if full else share[i]
            left -= targets[i]
        open_ones = open_ones - full if full else set()
    return targets


def _fill(sized: DataFrame, plan: dict, wanted: set) -> None:
    """Take documents of the ``wanted`` sources in the order of their hashes, from each
    source's ``start`` on and none above its ``longest``, until the next exceeds its ``need``."""
    first = {s: plan[s]["start"] for s in wanted}
    for s in wanted:
        plan[s]["end"] = HASHES
    for level in range(1, LEVELS + 1):
        if not wanted:
            break
        width = 1 << LEVEL_BITS * (LEVELS - level)
        edges = sized.sparkSession.createDataFrame([(s, plan[s]["start"], plan[s]["end"], float(plan[s]["need"]), plan[s]["longest"]) for s in wanted],
                                                   "of string, start long, end long, need double, longest long")
        inside = sized.join(F.broadcast(edges), F.expr("source <=> of and key >= start and key < end and size <= longest"))
        sums = inside.groupBy("source", "need", F.expr(f"key div {width}").alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        reached = {r.source: r for r in sums.withColumn("upto", F.sum("size").over(upto)).groupBy("source").agg(
            F.sum("size").alias("size"), F.min(F.when(F.col("upto") > F.col("need"), F.struct("bucket", "upto", "size", "rows"))).alias("at")).collect()}
        for source in list(wanted):
            spot, row = plan[source], reached.get(source)
            at = row["at"] if row else None
            if at is None:                      # all that is left fits
                spot["need"] -= row["size"] if row else 0
                spot["start"] = spot["end"]
            else:
                spot["need"] -= at.upto - at["size"]
                spot["start"], spot["end"] = max(spot["start"], at.bucket * width), (at.bucket + 1) * width
            if at is None or at.rows == 1 or level == LEVELS:
                spot["stretches"].append((first[source], spot["start"], spot["longest"]))
                spot["start"] = spot["end"]
                wanted.discard(source)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say for each document how many copies of it the mix takes.

    ``weights`` go to the sources in code-point order, null last, and repeat. A
    document's size is its number of words (null text: 0), and the mix is as large
    as the input. Returns the rows of ``docs`` with ``size``, ``source_size``,
    ``target`` (of its source), ``copies`` and ``taken`` (copies * size); columns
    of ``docs`` with these names are replaced. An empty table gives an empty one.

    A source misses its target by more than CLOSE only if no further document brings it
    nearer. Rows that repeat exactly share a hash and are taken together. Weights are set
    per source, so the table of sources, a row each, fits the driver. The
    histograms hold at most 2 ** LEVEL_BITS sums per source and level.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col(id_col), F.col(text_col)).bitwiseAND(HASHES - 1)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")), "sizes")

    totals = sorted(((r.source, r.size or 0, r.longest or 0) for r in sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("size").alias("longest")).collect()), key=lambda x: (x[0] is None, (x[0] or "").encode()))
    targets = share_targets([n for _, n, _ in totals], [weights[i % len(weights)] for i in range(len(totals))], most_repeats)
    plan = {}
    for (source, n, longest), target in zip(totals, targets, strict=True):
        copies = min(int(target // n), most_repeats) if n else 0
        plan[source] = {"source_size": n, "target": target, "copies": copies, "need": target - copies * n if copies < most_repeats else 0.0,
                        "start": 0, "longest": longest, "stretches": []}

    def missing() -> set:
        return {s for s, p in plan.items() if p["need"] > CLOSE * p["target"]}

    def chosen(stretches: Column, key: Column, size: Column) -> Column:
        return F.exists(stretches, lambda s: (key >= s["start"]) & (key < s["end"]) & (size <= s["longest"]))

    def planned() -> DataFrame:
        return F.broadcast(spark.createDataFrame([(s, p["source_size"], p["target"], p["copies"], p["need"], p["stretches"]) for s, p in plan.items()],
                                                 f"of string, source_size long, target double, copies long, need double, stretches {STRETCHES}"))

    while wanted := {s for s in missing() if plan[s]["start"] < HASHES}:
        _fill(sized, plan, set(wanted))
        if len(missing()) < len(wanted):        # a gap is long only in small sources
            few = spark.createDataFrame([(s,) for s in missing()], "of string")
            sized = stored(sized.join(F.broadcast(few), F.expr("source <=> of"), "left_semi"), "sizes")
        for spot in plan.values():
            spot["longest"] = min(spot["longest"], int(spot["need"]))
    if missing():                               # one more document may end nearer, though above
        left = sized.join(planned(), F.col("source").eqNullSafe(F.col("of"))).where(
            (F.col("size") > 0) & (F.col("size") < 2 * F.col("need")) & ~chosen(F.col("stretches"), F.col("key"), F.col("size")))
        left = left.groupBy("source", "need", "key").agg(F.sum("size").alias("all"), F.max("size").alias("size")).where("all < 2 * need")
        for row in left.groupBy("source").agg(F.min(F.struct(F.abs(F.col("all") - F.col("need")), "key", "size")).alias("next")).collect():
            if row.source in missing():
                plan[row.source]["stretches"].append((row.next.key, row.next.key + 1, row.next["size"]))

    kept, found = [c for c in docs.columns if c.lower() not in RESULTS], unused("found", docs)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.struct(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")).alias(found))
    cuts = planned().select(F.struct("*").alias(f"{found}_plan"))
    cut, own = F.col(f"{found}_plan"), F.col(found)
    copies = cut["copies"] + chosen(cut["stretches"], own["key"], own["size"]).cast("long")
    return rows.join(F.broadcast(cuts), own["source"].eqNullSafe(cut["of"])).select(
        *[F.col(f"`{c}`") for c in kept], own["size"].alias("size"), cut["source_size"].alias("source_size"), cut["target"].alias("target"),
        copies.alias("copies"), (copies * own["size"]).alias("taken"))
