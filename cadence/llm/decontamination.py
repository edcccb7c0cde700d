"""Find benchmark items inside documents by SimHash windows.

A document that holds an item shares one of the item's rarest five-word shingles with
it, so only such pairs are looked at. For them, windows as long as the item are laid
over the document wherever it repeats five words of the item, and fingerprinted by
SimHash over their shingles. Fingerprints are filed under RADIUS + 1 blocks of their
bits: two that differ in at most RADIUS bits agree in a block, so the join on blocks
finds every one. Candidates are confirmed by the similarity of their shingles, each
weighing as often as it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE = 5
RADIUS = 20                     # at a similarity of 0.8 about 10 of 64 bits differ
CUTS = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def runs(found: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; a shorter list is one run."""
    return F.when(F.size(found) < size, F.array(F.xxhash64(found))).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - size, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(size)])))


def simhash(hashes: Column) -> Column:
    """The 64 majority bits of a list of hashes."""
    def bit(done: Column, place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return done.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place))
                              .otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's blocks, each with its number."""
    return F.array(*[F.struct(F.lit(i).alias("n"), F.call_function("shiftrightunsigned", fingerprint, F.lit(a))
                              .bitwiseAND((1 << b - a) - 1).alias("bits"))
                     for i, (a, b) in enumerate(zip(CUTS[:-1], CUTS[1:], strict=True))])


def similarity(one: Column, other: Column) -> Column:
    """Shared occurrences of shingles over all occurrences."""
    def times(hashes: Column, wanted: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == wanted))
    shared = F.aggregate(F.array_intersect(one, other), F.lit(0), lambda n, h: n + F.least(times(one, h), times(other, h)))
    return shared / (F.size(one) + F.size(other) - shared)


def placed(listed: DataFrame, size: int) -> DataFrame:
    """``key, at, shingle`` for every run of ``size`` words in ``listed`` (``key, w``)."""
    count = F.size("w") - size + 1
    following = F.arrays_zip(*[F.slice("w", F.lit(k + 1), count).alias(f"w{k}") for k in range(size)])
    return listed.where(F.size("w") >= size).select("key", F.posexplode(following).alias("at", "run")).select(
        "key", "at", F.xxhash64(*[F.col("run")[f"w{k}"] for k in range(size)]).alias("shingle"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """A row per document and benchmark item that it holds: ``id_col``, ``item_col``
    and the best ``similarity``, at least ``least``.

    Letters count as lower case, and words are what white space separates. An item of
    fewer than five words is held where all its words stand in a row. Texts without
    words, null ones included, hold nothing and are held by nothing. Repeated rows of a
    document or an item give one row. Rows without an id are reported with a null id.
    Either table may be empty; other columns are ignored.
    """
    named = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("w")).where("size(w) > 0")
    named = stored(named.select("item", F.size("w").alias("length"), runs(F.col("w"), SHINGLE).alias("shingles"))
                   .withColumn("item_key", F.xxhash64("length", "shingles")), "items")
    items = stored(named.drop("item").dropDuplicates(["item_key"]).withColumn("print", simhash(F.col("shingles"))), "items")
    parts = items.select("item_key", "length", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
    short = [r.length for r in items.where(F.col("length") < SHINGLE).select("length").distinct().collect()]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    listed = rows.select("key", words(F.col("text")).alias("w"))
    found = reduce(DataFrame.unionByName, [placed(listed, size) for size in [SHINGLE, *short]])
    found = stored(found.join(parts.select("shingle").distinct(), "shingle"), "shared-shingles")

    # similar passages lack at most n - least * n of an item's n shingles, so they share one of any further
    times = found.groupBy("shingle").agg(F.count("*").alias("times"))
    place = F.row_number().over(Window.partitionBy("item_key").orderBy(F.coalesce("times", F.lit(0)), "shingle", "offset"))
    rare = parts.join(times, "shingle", "left").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
    pairs = found.select("key", "shingle").join(rare.select("shingle", "item_key").distinct(), "shingle").select("key", "item_key").distinct()
    starts = pairs.join(parts, "item_key").join(found, ["key", "shingle"]).select(
        "key", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length", "item_key")
    starts = starts.groupBy("key", "start", "length").agg(F.array_sort(F.collect_set("item_key")).alias("items"))
    starts = stored(starts.groupBy("key").agg(F.collect_list(F.struct("start", "length", "items")).alias("starts")), "windows")

    cut = F.transform("starts", lambda s: F.struct(s["items"].alias("items"), F.slice("w", s["start"] + 1, s["length"]).alias("w")))
    windows = (rows.join(starts, "key").select("id", "starts", words(F.col("text")).alias("w")).select("id", F.explode(cut).alias("window"))
               .select("id", "window.items", runs(F.col("window.w"), SHINGLE).alias("found")).distinct())
    windows = stored(windows.withColumn("found_print", simhash(F.col("found"))), "windows")
    filed = windows.withColumn("item_key", F.explode("items")).withColumn("block", F.explode(blocks(F.col("found_print"))))
    known = items.withColumn("block", F.explode(blocks(F.col("print"))))
    near = filed.join(known, ["item_key", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("found_print"))) <= RADIUS)
    alike = near.select("id", "item_key", "found", "shingles").distinct().withColumn("similarity", similarity(F.col("found"), F.col("shingles")))
    best = alike.where(F.col("similarity") >= least).groupBy("id", "item_key").agg(F.max("similarity").alias("similarity"))
    return best.join(named.select("item_key", "item").distinct(), "item_key").select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity")
