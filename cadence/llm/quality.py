"""Text quality by hierarchical empirical Bayes.

A classifier gives each document a probability of being good from its text alone.
Hosts, and paths within hosts, get posteriors from their documents: a group's mean is
shrunk towards the level above, the more so the fewer documents it has and the less
groups of that level differ. A document's score moves from its own evidence by as much
as its path's posterior differs from the mean of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored

LABELLED = 20_000               # the classifier is fitted on about so many labelled documents
RIDGE = 1e-3
WEAKEST, STRONGEST = 1.0, 1e6   # bounds of a prior's strength, in documents


def features(text: Column) -> list[Column]:
    """Shares of symbols, capitals and digits, of repeated words, and the words' length."""
    chars = F.greatest(F.length(text), F.lit(1))
    found = F.split(text, r"[\x20\x09-\x0D]+")
    share = [(chars - F.length(F.regexp_replace(text, signs, ""))) / chars for signs in ("[!#$%&*|<>=_~^]+", "[A-Z]+", "[0-9]+")]
    return [*share, 1 - F.size(F.array_distinct(found)) / F.size(found), F.log1p(chars / F.size(found)), F.log1p(chars) / 10]


def fit_classifier(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights of ``features`` and a constant, by logistic regression. Rows without text
    or label are left out; without both classes every document gets the classes' share."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    share = min(1.0, LABELLED / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    data = np.array(chosen.select(*features(F.col(text_col)), F.col(label_col).cast("double")).collect(), float).reshape(-1, 7)
    x, y = data[:, :-1], data[:, -1]
    weights = np.zeros(x.shape[1] + 1)
    if len(set(y)) < 2:
        weights[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return weights
    # the penalty weighs features alike only if they spread alike
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    deviation[deviation < 1e-9] = 1
    x = np.column_stack([(x - mean) / deviation, np.ones(len(x))])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) / len(y) - RIDGE * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + RIDGE * np.eye(len(weights)), slope)
    scaled = weights[:-1] / deviation
    return np.append(scaled, weights[-1] - scaled @ mean)


def logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, above: str) -> float:
    """How many documents the level ``above`` counts for, by the method of moments:
    few if the groups' means differ by more than chance."""
    spread = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("total") / F.col("n") - F.col(above)) ** 2).alias("between"),
                        F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("within"), F.count("*").alias("k")).first()
    if not spread.n or spread.n <= spread.k:
        return STRONGEST
    noise = spread.within / (spread.n - spread.k)
    real = (spread.between - noise * spread.k) / spread.n
    return float(np.clip(noise / real, WEAKEST, STRONGEST)) if real > 0 else STRONGEST


def score_quality(docs: DataFrame, weights: np.ndarray, host_col: str, path_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``evidence`` (of the text alone), ``host_posterior``, ``path_posterior``,
    ``score`` (0 to 1) and ``kept`` (a score of at least a half) for each row.

    Null text counts as empty. Rows without a host, or without a path, form a group of
    their own. Other columns are ignored; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line = sum((f * float(w) for f, w in zip(features(text), weights[:-1], strict=True)), F.lit(float(weights[-1])))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
                              (1 / (1 + F.exp(-line))).alias("evidence")), "evidence")
    paths = stored(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"),
                                                    F.sum(F.col("evidence") ** 2).alias("squares")), "paths")
    mean = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).withColumn("mean", F.lit(mean))
    strength = prior_strength(hosts, "mean")
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("host_posterior"))
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host"), "paths")
    strength = prior_strength(paths, "host_posterior")
    paths = stored(paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_posterior", (
        (F.col("total") + strength * F.col("host_posterior")) / (F.col("n") + strength)).alias("path_posterior")), "paths")
    joined = rows.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    score = 1 / (1 + F.exp(-(logit(F.col("evidence")) + logit(F.col("path_posterior")) - logit(F.lit(mean)))))
    return joined.select(F.col("id").alias(id_col), "evidence", "host_posterior", "path_posterior", score.alias("score"), (score >= 0.5).alias("kept"))
