"""The corpus pipeline as a whole and its language stage.  All texts are made up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def prose(seed, letters):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(60))


def rows():
    known = [(i, prose(i, "abcdefgh" if i % 2 else "stuvwxyz"), "en" if i % 2 else "fr", "s", 9, "kept") for i in range(40)]
    return known + [(100, prose(100, "stuvwxyz"), None, None, 9, None), (101, None, "en", "s", None, None), (102, "12 !", "fr", "s", 4, None),
                    (None, prose(103, "abcdefgh"), None, "s", 9, None)]


def test_language_stage_names_languages_and_drops_the_rest(spark):
    docs = spark.createDataFrame(rows(), DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    langs = {r.doc_id: r.lang for r in kept.collect()}
    assert langs == {**{i: "en" if i % 2 else "fr" for i in range(40)}, 100: "fr", None: "en"}


def test_an_empty_corpus_passes_through(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.count() == 0 and mixed.columns[:6] == [c.split()[0] for c in DOCS.split(", ")]
    assert mixed.columns[6:] == ["copy"]
