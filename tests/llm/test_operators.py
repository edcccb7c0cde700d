"""Each corpus operator against a plain computation on small rows, odd ones included.
All texts, addresses and numbers here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import (decontamination, interpolation, language, mixing, near_duplicates, order_minhash, personal_data, quality,
                         url_rules, warc)

DOCS = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"w{i}" for i in range(30_000))


def prose(seed, n=60, letters="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(40)] + [(100 + i, prose(100 + i, letters="stuvwxyz"), "fr", None) for i in range(40)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, "   \n\t", "fr", "s2"), (203, "12 34 !!", "en", "s1"), (204, LONG, None, "s9"),
             (205, prose(1), "en", "s1"), (206, prose(1), "en", "s2"), (None, prose(7), "en", "s0"), (207, "x", "en", "s0")]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).withColumn("size", F.lit("clash"))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_equal_brute_force(spark):
    rows, pick = [], random.Random(5)
    for group in range(12):
        base = prose(900 + group, 120).split()
        for copy in range(8):
            words = list(base)
            for _ in range(pick.choice([0, 1, 2, 3, 5, 8])):
                words[pick.randrange(len(words))] = f"edit{pick.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(500, None), (501, " "), (502, "two words"), (503, "Two  WORDS"), (None, rows[0][1])]

    def shingles(text, k=5):
        words = (text or "").lower().split()
        return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    sets = {i: shingles(t) for i, t in rows if i is not None}
    name = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(name)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = min(name[a], name[b])
        if before == name:
            break
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in found.items() if i is not None} == name
    assert all(r.n_shingles == len(sets[i]) and r.kept == (name[i] == i) for i, r in found.items() if i is not None)
    assert found[None].kept and found[None].component_id is None


def test_near_duplicates_in_large_buckets(spark):
    """Pages of one template, of which only pairs are similar enough."""
    rows = [(i, f"{prose(1, 170)} {prose(1000 + i // 2, 4)} {prose(2000 + i, 20)}") for i in range(300)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in found.items()} == {i: i - i % 2 for i in range(300)}


def test_languages(docs):
    model = language.learn_languages(docs.where("doc_id % 2 = 0"))
    found = by_id(language.identify_languages(docs.selectExpr("*", "1 as found", "2 as _judged", "3 as _lettered"), model))
    assert all(r._judged == 2 and r._lettered == 3 and r.found == 1 for r in found.values())
    assert all(found[i].lang_pred == "en" and found[100 + i].lang_pred == "fr" for i in range(1, 40, 2))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (200, 201, 202, 203))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_with_one_text_repeated(spark):
    rows = [(i, prose(i), "en") for i in range(50)] + [(100 + i, prose(100 + i, letters="stuvwxyz"), "fr") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    copies = docs.where("doc_id = 100").crossJoin(spark.range(300_000)).drop("id")
    found = by_id(language.identify_languages(docs, language.learn_languages(docs.unionByName(copies))))
    assert all(found[i].lang_pred == lang for i, _, lang in rows)


def test_phrases_are_longest_matches():
    sample, text = "the cat sat on the mat and the rat", "the rat sat on that mat xyz"
    model = language.build_model({"en": sample})
    coded = "".join(c if c.isalpha() else " " for c in text)
    known, phrases, at = set(sample), 0, 0
    while at < len(coded):
        end = at + 1
        while end < len(coded) and coded[at] in known and coded[at:end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    data = np.frombuffer(text.encode(), np.uint8)
    assert language.count_phrases(model, data, np.array([0, len(data)]))[0, 0] == phrases


def test_scores_count_like_plain_python(docs):
    found = by_id(interpolation.score_texts(docs, F.col("doc_id") % 7 != 2))
    counts, tokens = {}, {}
    for r in docs.collect():
        tokens[r.doc_id] = (r.text or "").lower().split() + [None]
        if r.doc_id is not None and r.doc_id % 7 != 2:
            for t in tokens[r.doc_id]:
                counts[t] = counts.get(t, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 1) / (n + v + 1)) for t in words)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == n
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(t in counts for t in words))
        assert found[i].score < 0


def test_weights_prefer_what_predicts():
    cells = np.array([[3, 1 + 4, 1 + 40, 90], [3, 0, 1 + 40, 10]], float)      # the pair is mostly right
    weights = interpolation.learn_weights(cells, 1000)
    assert weights[3, 0] > 0.7 and weights.sum(axis=1) == pytest.approx(np.ones(64)) and weights[0, 0] == 0


PERSONAL = ["mail a.b@c.de, then x@y.z_q@r.st", "@a.b c@d e@f.g.", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 10.0.0.255", "4111 1111 1111 1111 4111-1111-1111-1112",
            "4111111111111111 4111111111111111", "call +1 (743) 555-3824 or +49 30 1234567.", "é\x01ü\x02 a@b.cd", "9" * 5000, "1 2 " * 3000, "a" * 50_000 + "@", "", None,
            "card " + " ".join("4111111111111111"), "card " + "-".join("4111111111111111")]


def test_strict_personal_data(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind, value):
        number = re.sub("[^0-9]", "", value)
        doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
                "card": 12 <= len(number) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]
    df = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    for i, row in by_id(personal_data.find_personal_data(df, personal_data.learn(df))).items():
        text = "" if PERSONAL[i] is None or len(PERSONAL[i]) == 50_001 else PERSONAL[i]
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if sound(kind, m[0]))
        assert [(s.kind, s.start, s.end) for s in row.spans if s.strict] == [(kind, a, b) for a, _, b, kind in want]


def test_labelers_add_spans_and_mask(spark):
    rows = [(i, f"please call (0{i % 9}41) 555-{1000 + i} today") for i in range(60)] + [(100 + i, f"order no. 20{i % 10}1-555-{1000 + i} shipped") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(df, personal_data.learn(df)).withColumn("masked", personal_data.masked(F.col("text"), F.col("spans")))
    found = by_id(found)
    assert sum(found[i].masked == "please call [phone] today" for i in range(60)) == 60
    assert sum(bool(found[100 + i].spans) for i in range(60)) == 0


def test_personal_data_in_crowded_texts(spark):
    """Thousands of spans in one text; some touch or overlap."""
    pick = random.Random(6)
    forms = ["a{0}@b.org", "10.0.{0}.7", "+49 30 55{0}1234", "call (0241) 555-1{0}", "x +1.2.3.{0}.99.5555", "prose é\U0001F600", "tel 030 555 12{0}"]
    text = " ".join(pick.choice(forms).format(pick.randint(100, 255)) for _ in range(6000))
    df = spark.createDataFrame([(1, text), (2, text[:300])], "doc_id long, text string")
    found = personal_data.find_personal_data(df, personal_data.learn(df)).withColumn("masked", personal_data.masked(F.col("text"), F.col("spans")))
    for r in found.collect():
        want, at = [], 0
        strict = [(s.start, s.end) for s in r.spans if s.strict]
        for s in r.spans:
            if s.start >= at:
                want += [r.text[at:s.start], f"[{s.kind}]"]
            at = max(at, s.end)
            assert s.strict or not any(a < s.end and s.start < b for a, b in strict)
        assert r.masked == "".join([*want, r.text[at:]]) and len(r.spans) > len(r.text) / 30
        assert any(not s.strict for s in r.spans)


def test_leaks(spark):
    items = [(i, prose(300 + i, 20 + i)) for i in range(20)] + [(50, "too short"), (51, None), (52, "")]
    held = {i: f"{prose(i, 50)} {items[i][1].upper() if i % 2 else items[i][1]} {prose(70 + i, 30)}" for i in range(20)}
    rows = [*held.items(), (100, None), (101, ""), (102, LONG), (103, " ".join(items[3][1].split()[:12])), (104, "too short"), (1, held[1])]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(20)), (104, 50)]
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), empty).count() == 0


def test_leaks_equal_trying_all_windows(spark):
    """Items and documents share a phrase; some documents hold an item, whole or edited."""
    phrase, pick = "which of the following statements is correct about", random.Random(8)
    items = {i: f"{phrase} {prose(500 + i, 12)}" for i in range(30)} | {40: "two words", 41: "two words", 42: "lone"}
    docs = {100 + i: f"{prose(i, 20)} {phrase} {prose(700 + i, 20)}" for i in range(30)} | {200: "here stand two words", 201: "two other words", 202: "Lone", 203: ""}
    for i in range(30):
        copy = items[i].split()
        for _ in range(i % 4):
            copy[pick.randrange(len(copy))] = "edit"
        docs[i] = f"{prose(i, 9)} {' '.join(copy)} {prose(800 + i, 9)}"

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    want = {}
    for item, text in items.items():
        whole, n = shingles(text.lower().split()), len(text.split())
        for doc, held in docs.items():
            words = held.lower().split()
            best = max((sum((whole & own).values()) / sum((whole | own).values()) for i in range(len(words)) for own in [shingles(words[i:i + n])]), default=0)
            if best >= 0.8:
                want[doc, item] = pytest.approx(best)
    found = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == want


def test_leaks_compare_only_items_that_share_words(spark, monkeypatch):
    """With every limit open, what is compared is what is returned."""
    monkeypatch.setattr(decontamination, "RADIUS", 64)
    items = [(i, prose(300 + i, 20)) for i in range(20)]
    docs = spark.createDataFrame([(i, f"{prose(i)} {text}") for i, text in items], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), least=0.0)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def test_block_join_finds_all_within_radius(spark):
    pick = random.Random(3)
    one = pick.getrandbits(63)
    others = [one ^ sum(1 << b for b in pick.sample(range(63), decontamination.RADIUS)) for _ in range(200)]
    df = spark.createDataFrame([(one, x) for x in others], "a long, b long")
    assert df.where(F.size(F.array_intersect(decontamination.blocks(F.col("a")), decontamination.blocks(F.col("b")))) == 0).count() == 0


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r["size"] for r in rows)


def test_mix_goes_on_past_long_documents(spark):
    """Every source has a few documents as long as half of it."""
    pick = random.Random(4)
    rows = [(i, "w " * (700 if i % 50 < 6 else pick.randint(1, 40)), f"s{i % 6 // 2 if i % 50 < 6 else i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS.replace(" lang string,", "")).selectExpr("*", "1 as _key", "2 as _source", "3 as Size", "4 as found", "5 as need")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", "_key", "_source", "found", "need", "size", "source_size", "target", "copies", "taken"]
    found = mixed.collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        gap, fewest = own[0].target - sum(r.taken for r in own), min(r.copies for r in own)
        assert abs(gap) <= 350 and (gap <= 0.005 * own[0].target or not any(0 < r["size"] < 2 * gap for r in own if r.copies == fewest))
    assert all(r.copies <= 3 and r["size"] == len(rows[r.doc_id][1].split()) for r in found)
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, found))


def test_targets_stop_at_repeats():
    assert mixing.share_targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert mixing.share_targets([0, 0], [5, 2], 3) == [0, 0] and mixing.share_targets([], [], 3) == []


def test_fingerprints(spark):
    text, other = prose(1, 400), prose(2, 400)
    half = len(text) // 2
    rows = [(0, text), (1, text), (2, text[half:] + text[:half]), (3, other), (4, None), (5, ""), (6, "ab"), (7, LONG), (8, "ab" * 4000)]
    found = spark.createDataFrame(rows, "i int, t string").withColumn("p", order_minhash.order_minhash("t"))
    p = {r.i: r.p for r in found.collect()}
    pairs = spark.createDataFrame([(a, b, p[a], p[b]) for a in p for b in p], "a int, b int, x string, y string")
    near = {(r.a, r.b): r.n for r in pairs.withColumn("n", order_minhash.likeness(F.col("x"), F.col("y"))).collect()}
    assert p[0] == p[1] and p[4] == p[5] and near[4, 5] == 1 and near[0, 1] == 1
    assert near[0, 2] < 0.8 and near[0, 3] < 0.1 and near[0, 4] == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a.b/ c", "<p>é</p>" * 50), (2, "http://a.b/2", "<p>é</p>" * 50), (3, None, None), (4, "http://x", ""), (5, "http://y", prose(3, 9000)), (None, "http://z", "lone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = warc.write_archives(pages, str(tmp_path), "2025-01-01T00:00:00Z")
    found = by_id(warc.read_archives(spark, paths), "page_id")
    assert len(found) == 6 and all(r.error is None for r in found.values())
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3, 4, 5)] == [("revisit", 2), ("response", None), ("revisit", 4), ("response", None), ("response", None)]
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload) and found[i].payload_digest == warc.digest_of(payload)
        assert found[i].record_type == "revisit" or bytes(found[i].payload) == payload


def test_archives_keep_large_ids(spark, tmp_path):
    big = 2 ** 60
    rows = [(big + 1, "same"), (big + 3, "same"), (big + 5, "other"), (None, "none")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://a")).coalesce(1)
    found = warc.read_archives(spark, warc.write_archives(pages, str(tmp_path), "2025-01-01T00:00:00Z")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (big + 1, "revisit", big + 3), (big + 3, "response", None), (big + 5, "response", None), (None, "response", None)}


def test_dictionary_sample_of_any_crawl():
    for pages in (1, 400, 10 ** 6, 10 ** 9, 10 ** 12):
        assert warc.sampled_hashes(pages) / warc.HASHES * pages == pytest.approx(min(pages, warc.SAMPLE_PAGES), rel=0.01)


def test_broken_records_are_named():
    sound = warc.record(1, "http://a", b"text", None, "2025-01-01T00:00:00Z")
    assert "error" not in warc.parse(sound)
    assert "length" in warc.parse(sound[:-5] + b"\r\n\r\n")["error"]
    assert "digest" in warc.parse(sound.replace(b"\r\n\r\ntext", b"\r\n\r\ntexT"))["error"]
    assert "missing" in warc.parse(b"WARC/1.1\r\n\r\n")["error"]


def test_url_rules_equal_trying_all(spark):
    rules = [url_rules.UrlRule("net/", "block"), url_rules.UrlRule("example.net/en/", "allow"), url_rules.UrlRule("example.com/de", "block"), *url_rules.PATTERNS]
    urls = ["http://a.example.NET/en/1?x#y", "http://example.net/de/", "https://xexample.net/en/", "http://net/", "http://net", "ftp://b.example.com/deal", "http://c.org/ads/1",
            "http://casino-win.example.org/", "no url", "", None, "http://", "http://a.example.com/DE/"]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("*", "1 as host", "2 as found", "3 as _judged"), rules).collect()
    for r in found:
        host, path = url_rules.host_and_path(r.url)
        fits = [x for x in rules[:3] for h, _, p in [x.text.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, key=lambda x: len(x.text), default=None)
        assert r.rule == (best and best.text) and (best is None or r.verdict == best.verdict)
    assert {r.url: r.verdict for r in found if r.rule is None} | {"http://c.org/ads/1": "block", "http://casino-win.example.org/": "block"} == {r.url: r.verdict for r in found if r.rule is None}


def test_quality_shrinks_sparse_hosts(spark, docs):
    rows = [(i, prose(i) if i % 2 else prose(i, 30).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    weights = quality.fit_classifier(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    sites = [(i, rows[i][1], "good" if i % 2 else "bad", "p") for i in range(200)] + [(300, rows[0][1], "once", None), (301, None, None, None)]
    found = by_id(quality.score_quality(spark.createDataFrame(sites, "doc_id long, text string, host string, path string"), weights, "host", "path"))
    assert all(found[i].kept == bool(i % 2) for i in range(200))
    assert found[0].host_posterior < found[300].host_posterior < found[1].host_posterior
    assert quality.score_quality(docs.limit(0), weights, "source", "lang").count() == 0


def test_quality_tells_rare_symbols(spark):
    """A few symbols in every bad text are a small share, but a sure sign."""
    rows = [(i, prose(i) if i % 8 else prose(i).replace(" ", " | ", 6), int(i % 8 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = by_id(quality.score_quality(df.withColumn("site", F.lit("one")), quality.fit_classifier(df), "site", "site"))
    assert all((found[i].evidence >= 0.5) == bool(good) for i, _, good in rows)


def test_removing_stages_reach_rows_without_own_id(spark, tmp_path):
    """Ids are null or repeat, as after a redelivery."""
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, prose(1)), (5, prose(1)), (3, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (7, prose(3)), (7, prose(3)), (8, None),
            (None, f"{prose(4)} {prose(50, 30)}"), (9, f"{prose(5)} {prose(50, 30)}")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, row_key string")
    rows = [(*row, "own") for row in rows]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[i] for i in (2, 4, 6, 8, 9, 10)]))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, rows[:9]))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert interpolation.score_texts(none, F.lit(True)).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0
    assert personal_data.learn(none) == {}


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicates, lambda df: language.identify_languages(df, language.build_model({}))])
def test_long_texts_reach_python_in_small_batches(spark, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 4000).alias("text"))
    operator(texts.limit(2))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert sizes.agg(F.max("size")).first()[0] < 5 << 20
