"""Find secrets in texts: by rule, and by a small character network.

Rules find *assign* (a value given to a name like ``password`` or ``api_key``),
*access* (access key ids) and *hex* (long hexadecimal numbers).  Every other run of
``SHORTEST`` or more key characters with a digit is a candidate of kind *key*.  A
convolutional network scores all of them with their surroundings, and candidates above
its threshold are added to what the rules found; it never takes a rule's finding away.

The network learns from findings labelled by what they are: those of the rules are
secrets; numbers, addresses and names made of words are not.  Half of the examples have
their surroundings blanked and half are in capitals, so that it also knows secrets that
nothing announces and that no rule fits.  It learns from all findings: tasks train on shares
of four fifths of them and their weights are averaged, in rounds; the other fifth sets the threshold.

Null text is empty text and holds nothing, repeated rows are searched like any other,
and an empty table gives no rows.  Texts are searched whole; starts and ends count code
points, the end being exclusive.  Other columns of the documents are kept, but for any named
``candidates``, ``scores`` or ``spans``, which are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored

KINDS = ("assign", "access", "hex", "key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 12
KEY = re.compile(rf"[A-Za-z0-9+/_.=-]{{{SHORTEST},}}")
# Numbers, dates and IP addresses; names of words; hosts and file names.
HARMLESS = re.compile(r"[0-9.=/+_-]+|[A-Za-z]*[0-9]{0,4}([/_.=+-]+[A-Za-z]*[0-9]{0,4})*")

BEFORE, INSIDE, AFTER = 24, 40, 8  # characters the network sees around, in and after a candidate
RECALL = 0.98                      # share of held-out secrets that the threshold must keep
WIDTH, FILTERS, BATCH = 5, 16, 128
SHARE = 10_000                     # labelled findings that one task trains on, about
ROUNDS, STEPS = 4, 150             # averages taken, and batches trained on before each at least
UNIT = 2.0 ** -24                  # weights are averaged as whole multiples, so that their order is all the same
SIGHT = BEFORE + INSIDE + AFTER
SPAN = "kind string, start int, end int, sight string, secret boolean"


def _candidates(text: str) -> list[tuple]:
    """All candidates by start, with what the network sees and the label, if any."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), k, m.end()) for k, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    covered = sorted((start, end) for start, _, end in found)
    place, reach = 0, 0
    for m in KEY.finditer(text):
        while place < len(covered) and covered[place][0] < m.end():
            reach, place = max(reach, covered[place][1]), place + 1
        if reach <= m.start() and re.search("[0-9]", m[0]):
            found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end, _sight(text, start, end), _label(kind, text, start, end)) for start, kind, end in sorted(found)]


def _sight(text: str, start: int, end: int) -> str:
    value = text[start:end]
    if named := ASSIGN.match(text, start, end):
        start = named.start(1)
        value = named[1]
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + value[:INSIDE].ljust(INSIDE) + text[end:end + AFTER].ljust(AFTER)


def _label(kind: int, text: str, start: int, end: int) -> bool | None:
    if kind < 2:
        return True
    if HARMLESS.fullmatch(text, start, end) or "@" in text[max(0, start - 1):end + 1]:
        return False
    return True if kind == 2 else None


def _codes(sights: list[str]) -> np.ndarray:
    """Characters as numbers below 128; all non-ASCII ones are the same."""
    joined = "".join(sights).encode("utf-32-le")
    return np.minimum(np.frombuffer(joined, np.uint32), 127).astype(np.int64).reshape(-1, SIGHT)


@dataclass
class Network:
    """One layer of character filters, their maxima before, inside and after the
    candidate, and a logistic output scaled to probabilities."""

    filters: np.ndarray            # (WIDTH, 128, FILTERS)
    bias: np.ndarray
    weights: np.ndarray            # (3 * FILTERS,)
    offset: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def peaks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter answers most in each of the three parts, and how much."""
        width = SIGHT - WIDTH + 1
        answers = self.bias + sum(self.filters[k][codes[:, k:k + width]] for k in range(WIDTH))
        parts = (0, BEFORE - WIDTH + 1, BEFORE + INSIDE - WIDTH + 1, width)
        where = np.stack([a + answers[:, a:b].argmax(1) for a, b in zip(parts, parts[1:])], 1)
        return where, np.maximum(np.take_along_axis(answers, where, 1), 0)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return self.peaks(codes)[1].reshape(len(codes), -1) @ self.weights + self.offset

    def scores(self, sights: list[str], block: int = 2000) -> np.ndarray:
        """Probability of each candidate to be a secret."""
        slope, shift = self.scale
        raw = [self.raw(_codes(sights[i:i + block])) for i in range(0, len(sights), block)]
        return _logistic(slope * np.concatenate([np.empty(0), *raw]) + shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(codes: np.ndarray, secret: np.ndarray, start: Network | None = None) -> Network:
    """Fit by Adam on random batches that together hold every finding, going on from ``start``."""
    pick = np.random.default_rng(1)
    net = Network(*map(np.copy, (start.filters, start.bias, start.weights)), start.offset) if start else Network(
        pick.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), pick.normal(0, 0.1, 3 * FILTERS))
    steps = max(STEPS, -(-len(codes) // BATCH))
    order = np.concatenate([pick.permutation(len(codes)) for _ in range(-(-steps * BATCH // len(codes)))])
    values = [net.filters, net.bias, net.weights, np.array([net.offset])]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        rows = order[(step - 1) * BATCH:step * BATCH]
        seen = codes[rows]
        seen[:BATCH // 2, :BEFORE] = 32
        seen[:BATCH // 2, -AFTER:] = 32
        seen[::2] -= 32 * ((seen[::2] >= 97) & (seen[::2] <= 122))
        where, peaks = net.peaks(seen)
        error = (_logistic(peaks.reshape(BATCH, -1) @ net.weights + net.offset) - secret[rows]) / BATCH
        back = error[:, None, None] * net.weights.reshape(3, FILTERS) * (peaks > 0)
        slopes = [np.zeros_like(net.filters), back.sum((0, 1)), peaks.reshape(BATCH, -1).T @ error, error.sum(keepdims=True)]
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (seen[np.arange(BATCH)[:, None, None], where + k], np.arange(FILTERS)), back)
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            value -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        net.offset = float(values[3][0])
    return net


def _calibrate(net: Network, raw: np.ndarray, secret: np.ndarray, count: np.ndarray) -> None:
    """Set scale and threshold by held-out findings: ``count`` of them have the answer
    ``raw``, which ascends.  Both labels weigh the same."""
    share = count / np.where(secret, 2 * max(1, count[secret].sum()), 2 * max(1, count[~secret].sum()))
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = (_logistic(slope * raw + shift) - secret) * share
        slope, shift = slope - 0.05 * (error @ raw + 0.01 * (slope - 1)), shift - 0.05 * error.sum()
    net.scale = (float(slope), float(shift))
    # Any threshold up to the score that keeps the recall will do; halfway down to the
    # next harmless finding leaves room on both sides.
    scores = _logistic(slope * raw + shift)
    if secret.any():
        upto = count[secret].cumsum()
        highest = scores[secret][np.searchsorted(upto, (upto[-1] - 1) * (1 - RECALL), side="right")]
        below = scores[~secret & (scores < highest)].max(initial=0)
        net.threshold = max(0.5, float(highest + below) / 2)


def labelled_findings(candidates: DataFrame) -> DataFrame:
    """What the network sees of every labelled finding, once, with a number to deal it by."""
    findings = candidates.select(F.explode("candidates").alias("c")).select("c.sight", "c.secret").where("secret is not null")
    return findings.distinct().withColumn("place", F.xxhash64("sight"))


def deal(findings: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """All findings in shares of about ``SHARE`` rows.  Those of the rarer label are
    repeated, so that both labels weigh the same."""
    rarer = counts[True] < counts[False]
    copies = F.when(F.col("secret") == rarer, max(counts.values()) // min(counts.values())).otherwise(1)
    shares = -(-2 * max(counts.values()) // SHARE)
    return findings.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).withColumn(
        "share", F.pmod(F.xxhash64("place", "copy"), F.lit(shares)))


def learn(candidates: DataFrame) -> Network | None:
    """Train on all labelled findings.  None if the corpus lacks findings of one label."""
    findings = stored(labelled_findings(candidates), "labelled-findings")
    held = F.pmod("place", F.lit(5)) == 4
    known = findings.where(~held)
    counts = {False: 0, True: 0} | {r.secret: r["count"] for r in known.groupBy("secret").count().collect()}
    if min(counts.values()) < 8:
        return None
    net = None

    def fit(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["place", "copy", "secret"])
        fitted = _train(_codes(share["sight"].tolist()), share["secret"].to_numpy(bool), net)
        values = np.concatenate([fitted.filters.ravel(), fitted.bias, fitted.weights, [fitted.offset]])
        return pd.DataFrame({"units": [np.rint(values / UNIT).astype(np.int64)]})

    for _ in range(ROUNDS):
        fitted = deal(known, counts).groupBy("share").applyInPandas(fit, "units array<long>")
        mean = fitted.select(F.posexplode("units").alias("at", "units")).groupBy("at").agg(F.avg("units").alias("mean"))
        values = mean.toPandas().sort_values("at")["mean"].to_numpy() * UNIT
        filters, bias, weights, offset = np.split(values, np.cumsum([WIDTH * 128 * FILTERS, FILTERS, 3 * FILTERS]))
        net = Network(filters.reshape(WIDTH, 128, FILTERS), bias, weights, float(offset[0]))

    @F.pandas_udf("double")
    def answer(sights: pd.Series) -> pd.Series:
        return pd.Series(net.raw(_codes(sights.tolist())).round(2))

    answers = findings.where(held).groupBy(answer("sight").alias("raw"), "secret").count().toPandas().sort_values(["raw", "secret"])
    _calibrate(net, answers["raw"].to_numpy(float), answers["secret"].to_numpy(bool), answers["count"].to_numpy(float))
    return net


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``candidates`` in place of the text."""
    @F.pandas_udf(f"array<struct<{', '.join(f.replace(' ', ':', 1) for f in SPAN.split(', '))}>>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end", "sight", "secret"), c)) for c in _candidates(text or "")])

    return docs.withColumn("candidates", search("text")).drop("text")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, score) in place of the text.

    Rules' findings come with kinds assign, access and hex, the network's with kind key.
    """
    candidates = stored(find_candidates(docs), "secret-candidates")
    net = learn(candidates)

    @F.pandas_udf("array<double>")
    def judge(sights: pd.Series) -> pd.Series:
        scores = net.scores([s for row in sights for s in row])
        return pd.Series(np.split(scores, np.cumsum(sights.map(len))[:-1]))

    sights = F.transform("candidates", lambda c: c["sight"])
    scores = judge(sights) if net else F.transform("candidates", lambda c: F.lit(0.0))
    threshold = F.lit(net.threshold if net else 1.0)
    spans = F.transform(F.arrays_zip("candidates", F.col("scores")), lambda z: F.struct(
        z["candidates"]["kind"].alias("kind"), z["candidates"]["start"].alias("start"), z["candidates"]["end"].alias("end"), z["scores"].alias("score")))
    kept = F.filter(spans, lambda s: (s["kind"] != "key") | (s["score"] >= threshold))
    return candidates.withColumn("scores", scores).withColumn("spans", kept).drop("candidates", "scores")

