"""Each operator over a folder of tables: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (decontamination, divergence, interpolation, language, mixing, near_duplicates, personal_data, quality, secret_scan,
                         url_rules, warc)
from cadence.session import run_dir

#: Hosts and starts of paths to block or allow.
SITE_RULES = [url_rules.UrlRule("net/", "block"), url_rules.UrlRule("example.net/en/", "allow"),
              url_rules.UrlRule("example.com/de/", "block"), url_rules.UrlRule("org/fr/", "allow")]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's checksum falls into ``fold``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document from the labels of two thirds of them."""
    docs = table(spark, source_dir, "documents")
    model = language.learn_languages(docs.where(~held_out("doc_id", 3, 1)))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    paths = warc.write_archives(table(spark, source_dir, "pages"), run_dir(spark, "warc"), date="2025-01-01T00:00:00Z")
    return warc.read_archives(spark, paths).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every page by site rules and general patterns."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, [*SITE_RULES, *url_rules.PATTERNS]).drop("url")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality; its source is the host, its language the path.
    A third of the labels is held out."""
    docs = table(spark, source_dir, "documents")
    labelled = docs.where(~held_out("doc_id", 3, 1)).join(table(spark, source_dir, "labels").select("doc_id", "quality"), "doc_id")
    scores = quality.score_quality(docs, quality.fit_classifier(labelled), host_col="source", path_col="lang")
    return scores.withColumn("held_out", held_out("doc_id", 3, 1))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    docs = table(spark, source_dir, "documents")
    scores = interpolation.score_texts(docs, ~held_out("doc_id", 7, 2))
    return scores.withColumn("held_out", held_out("doc_id", 7, 2))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kinds: Iterable[str]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count personal data by kind in every document and say where it stands."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs)).select("doc_id", "spans")
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *_counted(strict, personal_data.KINDS), F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count secrets by rule in every document and say where they and other likely secrets stand."""
    found = secret_scan.find_secrets(table(spark, source_dir, "documents").select("doc_id", "text"))
    by_rule = F.filter("spans", lambda s: s["kind"] != "key")
    return found.select("doc_id", *_counted(by_rule, secret_scan.KINDS[:3]), F.sha2(_listed(by_rule), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from its language's other sources."""
    return divergence.audit_sources(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return decontamination.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), shingle_words=4, percent=80)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(table(spark, source_dir, "documents"))
    return mixed.select("doc_id", F.col("source"), "size", "source_size", "target", "copies", "taken")
