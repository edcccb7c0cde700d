"""Document fingerprints by Order MinHash, which follow the edit distance.

Every run of K bytes is numbered by its occurrence in the text, so repeats count.
The hashes are dealt into BINS bins; of each bin the two smallest are selected,
put back into text order and hashed as a pair. Moving a passage changes the order
of the pairs it belongs to, which plain MinHash does not notice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm import text as tx

K = 12
BINS = 64
DIGITS = 4                      # hexadecimal digits per bin


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Hash each run of one text together with the number of its earlier occurrences."""
    order = np.argsort(runs)
    ranked = runs[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return runs
    repeated = np.flatnonzero(np.append(same, False) | np.append(False, same))
    group = np.cumsum(np.append(True, ~same))[repeated]
    positions = order[repeated][np.lexsort((order[repeated], group))]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earlier = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    runs = runs.copy()
    runs[positions] = tx.mix(runs[positions] + earlier.astype(np.uint64) * np.uint64(tx.BASE)) * (earlier > 0) + runs[positions] * (earlier == 0)
    return runs


def _signature(runs: np.ndarray) -> np.ndarray:
    """A 16-bit value per bin; 0 for a bin without runs."""
    found = np.zeros(BINS, np.uint64)
    if not len(runs):
        return found.astype(">u2")
    hashes = _numbered(runs)
    bits = np.uint64(max(len(hashes).bit_length(), 1))
    keys = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    at = np.searchsorted(keys, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    ends = np.append(at[1:], len(keys))
    some, two = at < ends, at + 1 < ends
    place = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    one = place[np.minimum(at, len(keys) - 1)]
    other = np.where(two, place[np.minimum(at + 1, len(keys) - 1)], one)
    pair = tx.mix(hashes[np.minimum(one, other)] * np.uint64(3) + hashes[np.maximum(one, other)])
    return np.where(some, pair % np.uint64(65535) + np.uint64(1), found).astype(">u2")


@F.arrow_udf(T.StringType())
def order_minhash(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text, BINS groups of four hexadecimal digits.

    Equal texts have equal fingerprints. Null counts as empty text, whose groups are
    all 0000. A text shorter than K bytes is one run.
    """
    data, offsets = tx.utf8(texts)
    prints = []
    for a, b in tx.slices(offsets):
        part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        up, down = tx.powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) * up[:-1], out=sums[1:])
        runs = tx.mix((sums[K:] - sums[:-K]) * down[:max(len(part) + 1 - K, 0)]) if len(part) >= K else sums[:0]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= K:
                own = runs[start:end - K + 1]
            else:
                own = tx.mix((sums[end:end + 1] - sums[start]) * down[start]) if end > start else sums[:0]
            prints.append(_signature(own).tobytes().hex())
    return pa.array(prints, pa.string())


def likeness(one: Column, other: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those that either one fills;
    1 for two empty texts."""
    bins = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.struct(
        F.substring(one, i * DIGITS + 1, F.lit(DIGITS)).alias("a"), F.substring(other, i * DIGITS + 1, F.lit(DIGITS)).alias("b")))
    filled = F.filter(bins, lambda x: (x["a"] != "0000") | (x["b"] != "0000"))
    equal = F.size(F.filter(filled, lambda x: x["a"] == x["b"]))
    return F.when(F.size(filled) == 0, 1.0).otherwise(equal / F.size(filled))
