"""How far the vocabulary of each source departs from the other sources of its language.

Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.  A language
keeps the terms that at least ``MIN_DOCUMENTS`` of its documents hold.  In a group of
texts a kept term has the weight ``p = 1 + floor(SCALE * (count + 1) / (N + V))`` for N
occurrences of all V kept terms there.  Against another group's weight q it diverges by
``floor((p - q)**2 / q)``.  All arithmetic is in whole numbers.

Null text, language and source count as empty text.  A group without terms still takes
part; a language that keeps no term diverges by 0 everywhere.  Ties rank by the item's
UTF-8 bytes, an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
HELD_TERMS = 500_000               # counts a task holds before it passes them on
BLOCK_TERMS = 50_000               # terms whose columns are compared in one task

# Letters in lower case and the bytes of non-ASCII characters; all else separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            found = documents[lang, source]
            # The row without a term says that the group exists.
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * (len(terms) + 1), "source": [source] * (len(terms) + 1),
                "term": pa.array([None, *terms], pa.binary()).cast(pa.string()),
                "n": pa.array([0, *terms.values()], pa.int64()), "documents": pa.array([0, *map(found.__getitem__, terms)], pa.int64())})
        counts.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(TERM_BYTES).split()
            group, before = counts[lang, source], len(counts[lang, source])
            group.update(terms)
            documents[lang, source].update(set(terms))
            held += len(group) - before
        if held > HELD_TERMS:
            yield from passed_on()
            held = 0
    yield from passed_on()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each kept term per lang and source and, as ``lang_n``, in the
    whole language.  Rows without a term name the groups; ``lead`` marks one row a term."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # Dealt by term once; the sums, the filter and the totals stay in place.
    term = Window.partitionBy("lang", "term")
    added = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    totals = added.withColumns({"lang_n": F.sum("n").over(term), "in_documents": F.sum("documents").over(term),
                                "lead": F.min("source").over(term) == F.col("source")})
    return totals.where((F.col("in_documents") >= MIN_DOCUMENTS) | F.col("term").isNull()).drop("documents", "in_documents")


def _weight(count: str, total: str, kept: str = "kept") -> Column:
    """The weight of a term, in decimals wide enough for any count."""
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(28, 0)) * {SCALE}) DIV ({total} + {kept})")


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column: where each run starts, and its value."""
    starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    return starts, column[starts]


def _compare_columns(vocabulary: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of each source from each other over one block of the vocabulary.

    A row of ``vocabulary`` stands for ``terms`` terms of equal weights in all sources.
    """
    sources, absent = groups["source"].combine_chunks(), groups["absent"].to_numpy()
    found = {"source": [], "item": [], "value": []}
    cells = vocabulary["cells"].combine_chunks()
    row = pc.list_parent_indices(cells).to_numpy()
    source = pc.index_in(cells.flatten().field("source"), sources).to_numpy()
    weight = cells.flatten().field("p").to_numpy()
    # Bring terms of equal weights together, the most frequent sources first.
    leading = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
    second = np.minimum(leading + 1, len(row) - 1)
    order = np.lexsort((weight[second], source[second], weight[leading], source[leading]))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    edges = np.append(0, np.cumsum(vocabulary["terms"].to_numpy()[order]))
    by_source = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[by_source], np.arange(len(sources) + 1))
    columns = []
    for s in range(len(sources)):
        own = by_source[cuts[s]:cuts[s + 1]]
        column = np.full(len(order), absent[s])
        column[place[row[own]]] = weight[own]
        columns.append(_runs(column) if len(column) else (place, column))
    names = sources.to_pylist()
    for s, (starts, values) in enumerate(columns):
        for t in range(s):
            other_starts, other_values = columns[t]
            bounds = np.union1d(starts, other_starts)
            lengths = np.diff(np.append(edges[bounds], edges[-1]))
            p = values[np.searchsorted(starts, bounds, "right") - 1] if len(bounds) else values
            q = other_values[np.searchsorted(other_starts, bounds, "right") - 1] if len(bounds) else values
            found["source"] += [names[s], names[t]]
            found["item"] += [names[t], names[s]]
            found["value"] += [int(_divergence(p, q) @ lengths), int(_divergence(q, p) @ lengths)]
    found["lang"] = [groups["lang"][0].as_py()] * len(found["value"])
    return pa.table(found, pa.schema({"source": pa.string(), "item": pa.string(), "value": pa.int64(), "lang": pa.string()})).select(
        ["lang", "source", "item", "value"])


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language, over all kept terms.

    Terms with the same weights in every source are added up first.  A language's
    vocabulary is then cut into blocks; in a block, each source is a run-length coded
    column, and two sources are compared run by run.  A term holds one cell per source,
    far less than the table of all pairs of sources that is asked for.
    """
    blocks = F.ceil(F.greatest(F.col("kept"), F.lit(1)) / BLOCK_TERMS)
    cells = counts.where("term is not null").join(groups, ["lang", "source"]).withColumn("p", _weight("n", "total"))
    terms = cells.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p"))).alias("cells"), F.max(blocks).alias("blocks"))
    alike = terms.groupBy("lang", "blocks", "cells").agg(F.count(F.lit(1)).alias("terms"))
    dealt = alike.select("lang", "cells", "terms", F.pmod(F.xxhash64("cells"), "blocks").alias("block"))
    columns = groups.select("lang", "source", F.when(F.col("kept") > 0, _weight("0", "total", "greatest(kept, 1)")).otherwise(1).alias("absent"),
                            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    parts = dealt.groupBy("lang", "block").cogroup(columns.groupBy("lang", "block")).applyInArrow(
        _compare_columns, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def leading_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each source uses more than its language does, with their divergence."""
    cells = counts.where("term is not null and n > 0").join(groups, ["lang", "source"])
    weighed = cells.select("lang", "source", F.col("term").alias("item"), _weight("n", "total").alias("p"), _weight("lang_n", "lang_total").alias("q"))
    return weighed.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Rank, per ``lang`` and ``source`` of the documents, the other sources (part
    ``pair``) and the ``TOP_TERMS`` most telling terms (part ``term``) by divergence."""
    counts = stored(count_terms(docs), "term-counts")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("lead") & F.col("term").isNotNull()).alias("leads"))
    lang = Window.partitionBy("lang")
    groups = stored(sizes.withColumns({"kept": F.sum("leads").over(lang), "lang_total": F.sum("total").over(lang)}).drop("leads"), "term-groups")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(found: DataFrame, part: str) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    return ranked(compare_sources(counts, groups), "pair").unionByName(
        ranked(leading_terms(counts, groups), "term").where(F.col("rank") <= TOP_TERMS))
