"""Language identification by cross-parsing.

A text is cut into the fewest phrases that all occur in a sample of a language;
a suffix automaton of the sample yields each phrase as the longest match from
where the last one ended. The language whose sample needs the fewest phrases,
normalised by the text's length, is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.llm.storage import unused
from cadence.session import configure

SAMPLE_TEXTS = 60               # excerpts that a language is learned from, about
EXCERPT_CHARS = 300
BLOCK = 256                     # a phrase ends at the latest where a block of so many bytes does
BREAK = 1 << 30                 # marks a step that begins a new phrase
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``steps[language, state + class]`` is the next state; byte classes are shared."""

    languages: tuple[str, ...]
    classes: np.ndarray
    steps: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring; state 0 starts."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return steps


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model of one sample text per language."""
    raw = {name: tx.LOWER[np.frombuffer(sample.encode(), np.uint8)] for name, sample in sorted(samples.items())}
    letter = np.zeros(256, bool)
    letter[ord("a"):ord("z") + 1] = letter[0x80:] = True
    seen = np.unique(np.concatenate([np.empty(0, np.uint8), *raw.values()]))
    seen = seen[letter[seen]]
    classes = np.zeros(256, np.int32)            # 0: no letter, 1: letter that no sample has
    classes[letter] = 1
    classes[seen] = np.arange(2, len(seen) + 2)
    classes = classes[tx.LOWER]
    width = len(seen) + 2
    tables = []
    for sample in raw.values():
        states = suffix_automaton(classes[sample].tolist())
        start = np.full(width, BREAK, np.int64)
        for symbol, target in states[0].items():
            start[symbol] = target * width | BREAK
        table = np.tile(start, (len(states), 1))
        for state, steps in enumerate(states):
            table[state, list(steps)] = [target * width for target in steps.values()]
        tables.append(table.ravel())
    longest = max(map(len, tables), default=0)
    return LanguageModel(tuple(raw), classes, np.array([np.pad(t, (0, longest - len(t))) for t in tables], np.int32))


def count_phrases(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases of each text (row) in each language; all blocks advance together."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    starts = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    lengths = np.minimum(offsets[owner + 1] - starts, BLOCK)
    order = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    symbols = model.classes[data]
    running = np.searchsorted(-lengths, -np.arange(BLOCK), "left")
    phrases = np.ones((len(model.languages), len(starts)), np.int32)
    for k, steps in enumerate(model.steps):
        state = np.zeros(len(starts), np.int32)
        for column, active in enumerate(running.tolist()):
            if not active:
                break
            moved = steps[state[:active] + symbols[starts[:active] + column]]
            phrases[k, :active] += moved >> 30
            state[:active] = moved & (BREAK - 1)
    return np.array([np.bincount(owner, weights=row, minlength=len(sizes)) for row in phrases]).T


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language in ``lang_col`` from excerpts of about SAMPLE_TEXTS of its
    distinct texts, chosen by hash. Rows without text or label are left out.
    The model grows with the number of languages, not of texts."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = rows.select("lang", F.xxhash64("text").alias("key")).distinct()
    counts = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, SAMPLE_TEXTS / n) * (1 << 30)))]) \
        if counts else F.lit(None)
    if not counts:
        return build_model({})
    key = F.xxhash64("text")
    at = F.pmod(key, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    chosen = (rows.where(F.pmod(key, F.lit(1 << 30)) <= share[F.col("lang")])
              .select("lang", F.substring(F.col("text"), at, F.lit(EXCERPT_CHARS)).alias("excerpt")).distinct())
    samples: dict[str, list[str]] = {}
    for row in chosen.collect():
        samples.setdefault(row.lang, []).append(row.excerpt)
    return build_model({lang: " ".join(sorted(found)) for lang, found in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the language's share of belief).

    Null text and text without a letter get ``und`` and 0, as does every text if the
    model knows no language. Ties go to the first language by name. Columns of
    ``docs`` with these names are replaced.
    """
    known = configure(docs.sparkSession).sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            data, offsets = tx.utf8(column)
            names, scores = [], []
            for a, b in tx.slices(offsets):
                phrases = count_phrases(known.value, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                best = phrases.argmin(axis=1)
                beyond = phrases - phrases.min(axis=1, keepdims=True)
                scores.append(1 / np.exp2(-np.minimum(beyond, 60)).sum(axis=1))
                names.append(np.array(known.value.languages, object)[best])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([[], *names]), pa.string()),
                                              pa.array(np.concatenate([[], *scores]))], ["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered, found = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)), unused("found", docs)
    told = docs.select(*kept, F.struct(lettered.alias("lettered"), judged(F.col(text_col)).alias("by_phrases")).alias(found))
    return told.select(*kept, *[F.when(F.col(f"{found}.lettered"), F.col(f"{found}.by_phrases.{name}")).otherwise(F.lit(other)).alias(name)
                                for name, other in (("lang_pred", UNDETERMINED), ("score", 0.0))])
