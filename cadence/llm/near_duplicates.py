"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of ``HALVES`` half-bands each, of ``ROWS`` minima, are
computed per text. Every pair of a left and a right half-band is the key of one
table, so 2 * HALVES * ROWS minima serve HALVES ** 2 tables. At a similarity of
0.8 a pair of texts shares no table with a probability of about 0.0006.
Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.llm.components import components
from cadence.llm.storage import stored
from cadence.session import configure

HALVES = 8
ROWS = 2
BLOCK = 2000                   # texts of a shingle that one task compares with all others
BINS = 512                     # bits of the sketch that tells hopeless candidates
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(55)
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 2 * HALVES * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _half_bands(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 2 * HALVES half-band hashes for each non-empty shingle set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    bands = np.zeros((len(sets), 2 * HALVES), np.uint64)
    for k, factor in enumerate(FACTORS):
        bands[:, k // ROWS] = tx.mix(bands[:, k // ROWS] + np.minimum.reduceat(joined * factor, starts))
    return bands


def _sketch(found: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash in each of BINS ranges, 0 for an empty range, and
    how many ranges are filled."""
    at = np.searchsorted(found, EDGES)
    smallest = found[np.minimum(at, len(found) - 1)]
    filled = at < np.append(at[1:], len(found))
    bits = (tx.mix(smallest) & np.uint64(1)).astype(bool) & filled
    return np.append(np.packbits(bits).view(np.int64), filled.sum())


def _profiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tx.utf8(batch.column(1))
        for a, b in tx.slices(offsets):
            sets = tx.shingles(*tx.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), size)
            counts = np.array([len(s) for s in sets], np.int64)
            digests = np.array([tx.mix(s).sum() if len(s) else 0 for s in sets], np.uint64)
            bands = np.zeros((b - a, 2 * HALVES), np.uint64)
            if counts.any():
                bands[counts > 0] = _half_bands([s for s in sets if len(s)])
            sketches = np.array([_sketch(s) if len(s) else np.zeros(BINS // 64 + 1, np.int64) for s in sets])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                     for x in (bands.view(np.int64), sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(counts), pa.array(digests.view(np.int64)), *lists],
                ["id", "n_shingles", "digest", "bands", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        sets: dict[int, np.ndarray] = {}
        for key, value in (("a", "text_a"), ("b", "text_b")):
            ids, rows = np.unique(np.asarray(columns[key]), return_index=True)
            data, offsets = tx.utf8(columns[value].take(pa.array(rows)))
            for i, j in tx.slices(offsets):
                found = tx.shingles(*tx.words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]), size)
                sets.update(zip(ids[i:j].tolist(), found, strict=True))
        similar = []
        for a, b in zip(columns["a"].to_pylist(), columns["b"].to_pylist(), strict=True):
            one, other = sets[a], sets[b]
            if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
                similar.append(False)
                continue
            joined = np.sort(np.concatenate([one, other]))
            shared = int(np.count_nonzero(joined[1:] == joined[:-1]))
            similar.append(100 * shared >= percent * (len(joined) - shared))
        yield pa.RecordBatch.from_arrays([columns["a"], columns["b"]], ["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _listed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per text and shingle, with how many shingles the text has."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        data, offsets = tx.utf8(batch.column(1))
        for a, b in tx.slices(offsets):
            sets = tx.shingles(*tx.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), size)
            counts = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[a:b], counts)), pa.array(np.repeat(counts, counts)),
                                              pa.array(np.concatenate(sets).view(np.int64))], ["id", "n", "shingle"])


def _rare_pairs(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different components that can be similar enough, by their rarest shingles.

    With every text's shingles in one order, the rarest first, similar texts share one
    before either has too few left. A shingle's largest component is not paired with itself,
    and a pair has to pass the test of the sketches in ``members`` to leave the join. Where
    a shingle has many texts outside its largest component, these are dealt into blocks.
    """
    listed = texts.select("id", "text").mapInArrow(lambda it: _listed(it, size), "id long, n long, shingle long")
    counts = listed.groupBy("shingle").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle"))
    rare = (listed.join(counts.hint("merge"), "shingle").withColumn("left", F.col("n") - place + 1)
            .where(f"texts > 1 and 100 * left >= {percent} * n"))
    rare = stored(rare.select("shingle", "id", "n", "left").join(members, "id"), "rare-shingles")
    largest = (rare.groupBy("shingle", "component").agg(F.count("*").alias("texts")).groupBy("shingle")
               .agg(F.max(F.struct("texts", "component")).alias("largest"), F.sum("texts").alias("texts"), F.count("*").alias("components"))
               .where("components > 1").select("shingle", "largest.component", "texts", "largest.texts"))
    largest = largest.toDF("shingle", "largest", "texts", "alike").select(
        "shingle", "largest", F.ceil((F.col("texts") - F.col("alike")) / BLOCK).alias("blocks"))
    rare = stored(rare.join(largest.hint("merge"), "shingle"), "rare-shingles")
    one = rare.where("component <> largest").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).alias("one")
    other = rare.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("other")
    return one.join(other.hint("merge"), F.expr(
        "one.shingle = other.shingle and one.block = other.block and one.component <> other.component "
        "and (other.component = other.largest or one.id < other.id) "
        f"and {100 + percent} * least(one.left, other.left) >= {percent} * (one.n + other.n) and {_alike('one.', 'other.', percent)}")).select(
        F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct()


def _alike(one: str, other: str, percent: int) -> str:
    """Whether two sketches can belong to similar texts: at a similarity of 0.8 a tenth of
    the filled bits differ, and the root leaves four standard deviations."""
    filled = f"greatest({one}sketch[{BINS // 64}], {other}sketch[{BINS // 64}])"
    return (" + ".join(f"bit_count({one}sketch[{i}] ^ {other}sketch[{i}])" for i in range(BINS // 64))
            + f" <= {(100 - percent) / 200} * 1.05 * {filled} + 1.05 * sqrt({filled}) + 1")


def _parted(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components; merging never parts a bucket again."""
    bucket = Window.partitionBy("bucket")
    several = F.min("component").over(bucket) != F.max("component").over(bucket)
    return members.withColumn("several", several).where("several").drop("several")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union.

    Returns a row per row of ``docs``: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, itself included) and
    ``kept`` (the document stands for its group).

    Texts without words, null ones included, are linked with nothing. Rows that
    repeat an id count as one document if their texts are equal. Rows without an
    id are kept, with a null component. Other columns are ignored. Ids are
    integers.

    Texts with equal sets form one class, and only a class's smallest id goes on.
    In each table's bucket the member that meets most others is the hub, and all are
    compared with it. Where this leaves a bucket in several components, an exact join on
    its members' rarest shingles finds all links between them. Pairs whose sketches differ
    too much are not looked at in full.
    """
    configure(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(rows.mapInArrow(lambda it: _profiles(it, shingle_words),
                                      "id long, n_shingles long, digest long, bands array<long>, sketch array<long>"), "profiles")
    classes = stored(profiles.where("n_shingles > 0 and id is not null")
                     .groupBy("digest", "n_shingles", "bands", "sketch").agg(F.min("id").alias("id")), "classes")

    tables = classes.select("id", F.explode(F.expr(
        f"flatten(transform(slice(bands, 1, {HALVES}), (x, i) -> "
        f"transform(slice(bands, {HALVES + 1}, {HALVES}), (y, j) -> xxhash64(i, j, x, y))))")).alias("bucket"))
    buckets = (tables.groupBy("bucket").agg(F.count("*").alias("members"), *[
        F.sum(F.xxhash64("id", F.lit(k)) % (1 << 40)).alias(f"who{k}") for k in range(2)])
               .where("members > 1").groupBy("members", "who0", "who1").agg(F.min("bucket").alias("bucket")))
    # merge joins where both sides grow with the corpus: one plan at every size
    met = stored(tables.join(stored(buckets.select("bucket", "members"), "buckets").hint("merge"), "bucket"), "bucket-members")
    ranked = met.groupBy("id").agg(F.sum("members").alias("rank")).join(classes.select("id", "sketch"), "id")
    ranked = stored(ranked, "candidates")
    met = stored(met.join(ranked, "id"), "bucket-members")
    texts = stored(rows.join(ranked.select("id").hint("merge"), "id").dropDuplicates(["id"]), "candidate-texts")

    def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(both.mapInArrow(lambda it: _confirmed(it, shingle_words, percent), "a long, b long"), "links")

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        named = components(links.join(groups.toDF("a", "component_a"), "a").join(groups.toDF("b", "component_b"), "b")
                           .select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).toDF("component", "merged")
        return stored(groups.join(named, "component", "left").select("id", F.coalesce("merged", "component").alias("component")), "components")

    hubs = met.groupBy("bucket").agg(F.max_by(F.struct("id", "sketch"), F.struct("rank", "id")).alias("hub"))
    links = confirmed(met.join(hubs, "bucket").where("id <> hub.id and " + _alike("", "hub.", percent))
                      .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), texts)
    groups = stored(ranked.select("id").join(components(links), "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")), "components")
    apart = stored(_parted(met.join(groups, "id")).select("id", "component", "sketch").distinct(), "apart")
    if not apart.isEmpty():
        left = texts.join(apart.select("id").hint("merge"), "id", "left_semi")
        groups = merged(groups, confirmed(_rare_pairs(left, apart, shingle_words, percent), texts))
    named = stored(classes.join(groups, "id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component_id")), "class-components")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (profiles.select("id", "n_shingles", "digest").join(named, ["digest", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
