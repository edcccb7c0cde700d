"""Prepare a corpus in five stages, each over all that the one before it kept.

``run(spark, source_dir)`` reads ``documents.parquet`` and ``benchmark.parquet`` there.
Stages return the columns of documents, and the last one adds ``copy``.  Rows without text
go in the first stage; rows without an id or a source stay.  Of rows that repeat exactly,
one stays.  An empty table passes through, and further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, language, mixing, near_duplicates, personal_data
from cadence.llm.storage import stored, unused


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those without text or letters, and
    name the language of those that had none."""
    found = language.identify_languages(docs, language.learn_languages(docs))
    told = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of each row's own, as ids may be null or repeat, and its name."""
    key = unused("row_key", docs)
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null ids last."""
    keyed, key = _keyed(docs)
    found = stored(near_duplicates.near_duplicates(keyed, key).where("not kept").select(key, "component_id"), "copies")
    members = found.unionByName(found.select(F.col("component_id").alias(key), "component_id").distinct())
    members = stored(members.join(keyed.select(key, "doc_id"), key), "copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first"))
    copies = stored(members.join(first.select(f"first.{key}"), key, "left_anti").select(key), "copies")
    return keyed.join(copies, key, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    keyed, key = _keyed(docs)
    leaks = stored(decontamination.find_leaks(keyed, benchmark, id_col=key).select(key).distinct(), "leaks")
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind in brackets in place of personal data; ``n_chars`` follows the text."""
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))
    found = found.withColumn("text", personal_data.masked(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks, a row per ``copy``."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
