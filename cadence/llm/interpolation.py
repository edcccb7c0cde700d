"""Language-model scores by deleted interpolation of bigrams, words and a uniform rest.

Texts are gathered in blocks of a few megabytes. A block asks for the counts of its
own distinct words and word pairs only; the requests are dealt by hash range, each
range adds up what all blocks hold, and the answers go back to the blocks. So a very
frequent word costs one entry per block, and no task holds a whole vocabulary.

The mixture weights depend on how often the context was seen. They are learned by
expectation-maximisation on an eighth of the learning texts, whose own counts are
left out for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.llm.storage import stored

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20          # text per hash range; sets how many entries a task adds up
KEPT, TUNING, OTHER = 0, 1, 2   # a block's texts: counted, counted but not for the weights, scored only
END = np.uint64(0x5851F42D4C957F2C)
STEPS = 4                       # probabilities are told apart to a quarter of a bit for the weights
EM_ROUNDS = 60


def pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, bytes of equal weight together, compressed."""
    return zstd.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstd.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the block's own list of words, an end after each text."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        kinds = np.asarray(batch.column(2))
        for kind in np.unique(kinds).tolist():
            rows = pa.array(np.flatnonzero(kinds == kind))
            ids = batch.column(0).take(rows)
            data, offsets = tx.utf8(batch.column(1).take(rows))
            for a, b in tx.slices(offsets, BLOCK_BYTES):
                tokens, sizes = [], []
                own = offsets[a:b + 1]
                for i, j in tx.slices(own):
                    found, bounds = tx.words(data[own[i]:own[j]], own[i:j + 1] - own[i])
                    tokens.append(np.insert(found, bounds[1:], END))
                    sizes.append(np.diff(bounds) + 1)
                words, places = np.unique(np.concatenate(tokens) & ~np.uint64(1), return_inverse=True)
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([kind], pa.int32()), pa.array([ids.slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                     *[pa.array([x], pa.binary()) for x in (pack(np.concatenate(sizes)), words.tobytes(), pack(places))]],
                    ["block", "kind", "ids", "sizes", "words", "places"])


def _entries(sizes: bytes, words: bytes, places: bytes) -> tuple:
    """A block's distinct words and pairs, sorted, with counts, and where each token's are."""
    sizes, words, places = unpack(sizes).astype(np.int64), np.frombuffer(words, np.uint64), unpack(places)
    first = np.cumsum(sizes) - sizes
    tokens = words[places]
    before = np.roll(tokens, 1)
    before[first] = END & ~np.uint64(1)
    pairs, of_pair = np.unique(tx.mix(before * np.uint64(3) + tokens) | np.uint64(1), return_inverse=True)
    entries = np.concatenate([words, pairs])
    order = np.argsort(entries)
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    counts = np.concatenate([np.bincount(places, minlength=len(words)), np.bincount(of_pair, minlength=len(pairs))])
    return entries[order], counts[order], at[places], at[len(words) + of_pair], first


def _requests(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    edges = (np.arange(1, ranges, dtype=object) * (1 << 64) // ranges).astype(np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            entries, counts, *_ = _entries(row["sizes"], row["words"], row["places"])
            cuts = [0, *np.searchsorted(entries, edges).tolist(), len(entries)]
            held = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array([row["block"]] * len(held), pa.int64()), pa.array([row["kind"]] * len(held), pa.int32()),
                 pa.array([entries[cuts[k]:cuts[k + 1]].tobytes() for k in held], pa.binary()),
                 pa.array([pack(counts[cuts[k]:cuts[k + 1]]) for k in held], pa.binary())],
                ["range", "block", "kind", "entries", "counts"])


def _answers(table: pa.Table) -> pa.Table:
    """Counts over all learning texts, and over those that are not for tuning."""
    rows = table.select(["block", "kind", "entries", "counts"]).to_pylist()
    parts = [np.frombuffer(r["entries"], np.uint64) for r in rows]
    found, at = np.unique(np.concatenate(parts), return_inverse=True)
    ends = np.cumsum([0, *map(len, parts)])
    kept, tuning = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    for row, a, b in zip(rows, ends[:-1], ends[1:], strict=True):
        if row["kind"] != OTHER:
            (kept if row["kind"] == KEPT else tuning)[at[a:b]] += unpack(row["counts"])
    total = kept + tuning
    word = found & np.uint64(1) == 0
    spread = zip(rows, ends[:-1], ends[1:], strict=True)
    answers = [(r["block"], pack(total[at[a:b]]), pack(kept[at[a:b]]) if r["kind"] == TUNING else None) for r, a, b in spread]
    blocks, totals, keeps = map(list, zip(*answers, strict=True))
    n = len(rows)
    return pa.table({"block": pa.array(blocks, pa.int64()), "range": table["range"].combine_chunks(), "total": pa.array(totals, pa.binary()),
                     "kept": pa.array(keeps, pa.binary()), "words": pa.array([int((word & (total > 0)).sum())] + [0] * (n - 1), pa.int64()),
                     "kept_words": pa.array([int((word & (kept > 0)).sum())] + [0] * (n - 1), pa.int64())})


def _counted(row: dict, which: str) -> tuple:
    """Counts of each token's pair, context and word, and where its text begins."""
    _, _, at_word, at_pair, first = _entries(row["sizes"], row["words"], row["places"])
    counts = np.concatenate([unpack(x[which]) for x in row["answers"]]).astype(np.int64)
    word = counts[at_word]
    context = np.roll(word, 1)
    context[first] = word[first[1] - 1] if len(first) > 1 else word[-1]      # texts begin as often as they end
    return counts[at_pair], context, word, first


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def _level(p: np.ndarray) -> np.ndarray:
    """0 for impossible, else one more than the probability's bits in STEPS steps."""
    return np.where(p > 0, 1 + np.round(-np.log2(np.maximum(p, 1e-30)) * STEPS), 0).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            pair, context, word, _ = _counted(row, "kept")
            cells, n = np.unique(np.stack([_bucket(context), _level(pair / np.maximum(context, 1)), _level(word / tokens)]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], ["bucket", "pair", "word", "n"])


def learn_weights(cells: np.ndarray, words: int) -> np.ndarray:
    """Weights of pair, word and uniform estimates by context bucket, from rows of
    bucket, pair level, word level and count. Buckets without data take the weights
    of all; a context never seen gives the pair no weight."""
    chance = np.stack([np.where(cells[:, k] > 0, np.exp2((1 - cells[:, k]) / STEPS), 0) for k in (1, 2)] + [np.full(len(cells), 1 / (words + 1))], axis=1)

    def learned(rows: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS if rows.any() else 0):
            share = chance[rows] * weights
            weights = (share / share.sum(axis=1, keepdims=True) * cells[rows, 3:]).sum(axis=0) / cells[rows, 3].sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    everywhere = learned(np.ones(len(cells), bool))
    table = np.array([learned(cells[:, 0] == b) if (cells[:, 0] == b).any() else everywhere for b in range(64)])
    table[0] = [0, *(table[0, 1:] / table[0, 1:].sum())]
    return table


def _scores(batches: Iterator[pa.RecordBatch], tokens: int, words: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            pair, context, word, first = _counted(row, "total")
            mix = weights[_bucket(context)]
            chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (words + 1)
            base = np.log10((word + 1) / (tokens + words + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(unpack(row["sizes"]).astype(np.int64)),
                 *[pa.array(np.add.reduceat(x, first)) for x in ((word > 0).astype(np.int64), base, np.log10(chance))]],
                ["id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``learn_from`` is true.

    Returns a row per row of ``docs``: ``id_col``, ``n_tokens`` (its words and one
    end), ``n_known`` (those the learning texts have), ``train_tokens``,
    ``base_score`` (add-one single words) and ``score`` (the mixture), both log10
    probabilities of the whole text. Null text is empty text: an end only. Ids are
    integers and may be null or repeated. Without learning texts nothing is known
    and every token is equally likely.
    """
    tuned = F.pmod(F.xxhash64(F.col(id_col), F.lit("tuning")), F.lit(8)) == 0
    kind = F.when(~F.coalesce(learn_from, F.lit(False)), OTHER).when(tuned, TUNING).otherwise(KEPT)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), kind.cast("int").alias("kind"))
    blocks = stored(rows.mapInArrow(_blocks, "block long, kind int, ids array<long>, sizes binary, words binary, places binary"), "blocks")
    # a text's size in tokens is counted where it is scored; here only their sum is needed
    lengths = {r.kind: r for r in rows.groupBy("kind").agg(
        F.sum(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).alias("tokens"),
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes")).collect()}
    kept, tuning = (lengths[k].tokens if k in lengths else 0 for k in (KEPT, TUNING))
    ranges = 1 + sum(r.bytes for r in lengths.values()) // RANGE_BYTES

    requests = blocks.drop("ids").mapInArrow(lambda it: _requests(it, ranges), "range int, block long, kind int, entries binary, counts binary")
    answers = stored(requests.groupBy("range").applyInArrow(
        _answers, "block long, range int, total binary, kept binary, words long, kept_words long"), "answers")
    seen = answers.agg(F.sum("words").alias("words"), F.sum("kept_words").alias("kept_words")).first()

    def answered(some: DataFrame, column: str) -> DataFrame:
        per_block = answers.where(f"{column} is not null").groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("range", column))).alias("answers"))
        return some.join(per_block, "block")

    cells = answered(blocks.where(F.col("kind") == TUNING), "kept").mapInArrow(
        lambda it: _tally(it, max(kept, 1)), "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights(np.array(cells, np.float64).reshape(-1, 4), seen.kept_words or 0)
    scored = answered(blocks, "total").mapInArrow(
        lambda it: _scores(it, kept + tuning, seen.words or 0, weights), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(kept + tuning).cast("long").alias("train_tokens"), "base_score", "score")
