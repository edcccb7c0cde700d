"""Conversation repair, secret scan and source divergence against plain computations.
All messages, keys and texts here are made up for the tests, faults included."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import conversations, divergence, secret_scan

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def cheapest_repair(rows):
    """Least (cost, audit) over all edits, and the repaired lines, by exhaustive search."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.md5((r[3] or "").encode()).hexdigest()))
    seen, faults = set(), []
    for _, _, role, text in rows:
        visible = VISIBLE.findall(text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(rows):
            own, text = rows[i][2] or "", rows[i][3]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] in (None, "truncated"):
                more = faults[i] is not None
                heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, own[:1], (*lines, f"{own}:{text}")))


def made_up_conversations():
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why", " \t", "", None, "So?\n", "Well, ", "Hm."]
    rows = [(c, pick.choice([None, *range(9)]) if c % 5 == 0 else t, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             pick.choice(texts) if pick.random() < 0.5 else f"Line {pick.randrange(99)}.") for c in range(120) for t in range(pick.randrange(1, 9))]
    return rows + [(None, 0, "user", "Hi."), (None, 0, "user", "Hi."), (500, None, None, None)]


def test_repair_equals_exhaustive_search(spark):
    rows = made_up_conversations()
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit("clash"))
    got = {r.conv_id: r for r in conversations.audit_conversations(df).collect()}
    audits = conversations.audit_conversations(df)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(conversations.repair_conversations(df, audits)).collect()}
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    assert set(got) == set(groups)
    for conv_id, group in groups.items():
        faults, cost, audit, repaired = cheapest_repair(group)
        r = got[conv_id]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.cost, r.audit) == (cost, audit)
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(repaired.encode()).hexdigest()


def test_reports_cover_conversations_that_lose_all_rows(spark):
    df = spark.createDataFrame([(1, 3, "user", " "), (2, 3, "user", "A."), (2, 7, "assistant", "B.")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_reports(df).collect()}
    assert (got[1].audit, got[1].cost, got[1].sha256) == ("D", 3, hashlib.sha256().hexdigest())
    assert (got[2].audit, got[2].gaps, got[2].illegal) == ("KK", 3, 0)
    assert conversations.repair_reports(df.limit(0)).count() == 0


def test_long_conversations_are_ranked_in_pieces(monkeypatch):
    """Cutting the rows anywhere gives the audits of the whole."""
    pick = np.random.default_rng(2)
    kinds, first = pick.integers(0, 12, 5000), np.array([0, 3, 40, 41, 4900])
    whole = conversations._edits(kinds, first)
    monkeypatch.setattr(conversations, "PIECE", 7)
    audits, cost = conversations._edits(kinds, first)
    assert audits == whole[0] and (cost == whole[1]).all()


def test_divergence_equals_plain_arithmetic(spark):
    pick = random.Random(6)
    words = ["Über", "été", "alpha", "BETA", "beta", "gamma", "x", "日本", "delta"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "ç", None]), " ".join(pick.choices(words, k=pick.randrange(12))) + "4,5") for _ in range(80)]
    rows += [("fr", "a", None), ("fr", "b", ""), ("fr", "c", "12 !"), ("en", "long", "alpha " * 50_000)]
    lower = {i: i + 32 for i in range(65, 91)}
    count, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    want = set()
    for lang in {lang for lang, _ in count}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for other, s in count if other == lang]

        def weights(n):
            return {t: 1 + 10 ** 9 * (n[t] + 1) // (sum(n[k] for k in kept) + len(kept)) for t in kept}
        total = weights(sum((count[lang, s] for s in sources), Counter()))
        by_source = {s: weights(count[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in by_source.items() if o != s]
            terms = [(-((p[t] - total[t]) ** 2 // total[t]), t.encode(), t) for t in kept if count[lang, s][t] and p[t] > total[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                want |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found), 1)}
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("clash"))
    assert {tuple(r) for r in divergence.audit_sources(df).collect()} == want
    assert divergence.audit_sources(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def secret_texts():
    """Made-up keys among made-up prose, numbers and addresses."""
    pick = random.Random(9)

    def key(letters, n):
        return "".join(pick.choices(letters, k=n))
    rows = []
    for i in range(300):
        kind = ("hex", "named", "number", "address", "words")[i % 5]
        value = {"hex": key("0123456789abcdef", 40), "named": 'api_key = "' + key("abcdefXYZ0123456789", 30) + '"', "number": key("0123456789", 16),
                 "address": f"10.{i}.{i}.{i}:8080/12", "words": f"part-{i}-of-many/words.html"}[kind]
        rows.append((i, f"some words {i} before {value} and more after"))
    return rows + [(900, None), (901, ""), (902, "word " * 40_000 + "AKIA" + "Z9" * 8), (903, "token=abc TOKEN: 'éabcdefghijklm' secret:token:abcdefghijklmnop"),
                   (904, "left alone F3EF4D6B2755A36D7D9C25BD72C4D5F6 without a name"), (905, "toKen = abcdefghijklmnop")]


def test_secrets_by_rule_and_by_network(spark, secret_texts):
    named = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    df = spark.createDataFrame(secret_texts, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(df).collect()}
    for doc_id, text in secret_texts:
        text = text or ""
        want = [("assign", *m.span()) for m in named.finditer(text) if len(m[1]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted((s.kind, s.start, s.end) for s in got[doc_id] if s.kind != "key") == sorted(want)
    added = {doc_id for doc_id, spans in got.items() for s in spans if s.kind == "key"}
    assert 904 in added and not added & set(range(300))
    assert secret_scan.find_secrets(df.limit(0)).count() == 0


def test_network_is_right_on_held_out_findings(secret_texts):
    found = [c for _, text in secret_texts[:300] for c in secret_scan._candidates(text) if c[4] is not None]
    order = np.random.default_rng(5).permutation(len(found))
    sights, secret = [found[i][3] for i in order], np.array([found[i][4] for i in order])
    cut = len(found) * 2 // 3
    net = secret_scan._train(secret_scan._codes(sights[:cut]), secret[:cut])
    assert ((net.scores(sights[cut:]) >= net.threshold) == secret[cut:]).mean() >= 0.95


def test_network_learns_from_every_finding(spark, monkeypatch):
    """More findings than one task trains on, made up; none is left out and both labels weigh the same."""
    monkeypatch.setattr(secret_scan, "SHARE", 2000)
    value = F.when(F.col("id") % 4 == 0, F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)).otherwise(F.lpad((F.col("id") * 7919).cast("string"), 16, "3"))
    sight = F.concat(F.lpad(F.lit("before "), secret_scan.BEFORE, " "), F.rpad(value, secret_scan.INSIDE, " "), F.rpad(F.lit(" after"), secret_scan.AFTER, " "))
    seen = spark.range(9000).select(sight.alias("sight"), (F.col("id") % 4 == 0).alias("secret"))
    candidates = seen.select(F.array(F.struct("sight", "secret")).alias("candidates"))
    dealt = secret_scan.deal(secret_scan.labelled_findings(candidates), {True: 2250, False: 6750}).toPandas()
    assert dealt["sight"].nunique() == 9000 and dealt["secret"].mean() == 0.5 and dealt["share"].nunique() == 7
    net, rows = secret_scan.learn(candidates), seen.toPandas()
    assert ((net.scores(rows["sight"].tolist()) >= net.threshold) == rows["secret"]).mean() >= 0.99
