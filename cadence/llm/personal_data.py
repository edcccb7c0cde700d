"""Personal data in text, found by labelers whose votes are weighed against each other.

Strict patterns give the certain spans. Looser patterns give candidates, on which
pattern, gazetteer and context labelers vote. Expectation-maximisation estimates
how reliable each labeler is from how they agree over all documents, without hand-made
labels; the resulting beliefs train a classifier on the span's own form, and that
decides on each candidate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
#: Strict patterns. Looking behind keeps the search from starting again inside a run;
#: it comes after the first sign, so that most places fail at once.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates that the strict patterns leave out: spelled-out addresses, numbers without a plus.
LOOSE = {
    "email": r"(?i)\b[a-z0-9._-]{2,64}\x20?[(\[]at[)\]]\x20?[a-z0-9-]{2,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z]{2,63}){1,3}\b",
    "phone": r"(?=[0-9(])(?<![0-9+.-])(?<![0-9+][\x20(])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20-])[0-9]{3,4}[\x20-][0-9]{3,5}(?![\x20.-]?[0-9])",
}
#: What a text must contain for the patterns to be worth a search.
HINTS = {"email": "@", "ip": "[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"(?i)[(\[]at[)\]]", "phone": "[0-9]{2}"}
CUES = {"email": "mail|contact|write|kontakt|correo|courriel", "phone": "phone|tel|call|mobile|fax|anruf|llam|appel"}
ENDINGS = "com|org|net|edu|gov|info|de|fr|es|uk|eu"
LABELERS = ("form", "gazetteer", "context")
SPAN = "array<struct<start:int,end:int,rank:int,strict:boolean,votes:string,shape:string>>"
ROUNDS = 50
MARKS = "\x01\x02"
PART = 1000


def running(values: Column, combine: Callable[[Column, Column], Column], step: int = 1) -> Column:
    """Each value combined with all before it (``step`` -1: all after it), in as many passes
    as the list's length has bits. Beyond the list's ends ``combine`` gets null."""
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))))
    return F.aggregate(passes, values, lambda done, k: F.transform(
        done, lambda x, i: combine(x, F.get(done, i - step * F.call_function("shiftleft", F.lit(1), k)))))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value, before`` of all matches; offsets count code points."""
    parts = F.split(F.regexp_replace(text, pattern, "\x01$0\x02"), f"[{MARKS}]", -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def spans(parts: Column, ends: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
            F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), F.get(parts, i).alias("value"),
            F.lower(F.substring(F.get(parts, i - 1), -30, 30)).alias("before")))

    def added(one: Column, other: Column) -> Column:
        return one + F.coalesce(other, F.lit(0))

    return named(parts, lambda p: F.when(F.size(p) < 3, none).otherwise(
        named(F.transform(p, F.length), lambda lengths: named(running(lengths, added), lambda ends: spans(p, ends)))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits' checksum, every second one from the right doubled, ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def votes(kind: str, value: Column, before: Column) -> Column:
    """One of + (personal), - (not) and 0 (no opinion) from each of LABELERS."""
    count = F.length(digits(value))
    if kind == "email":
        form, gazetteer = F.lit("+"), F.when(value.rlike(rf"(?i)(?:{ENDINGS})$"), "+").otherwise("-")
    else:
        form = F.when(count.between(9, 15), "+").otherwise("-")
        gazetteer = F.when(value.rlike(r"^\(?0"), "+").when(value.rlike(r"^(?:19|20)[0-9]{2}[\x20-]"), "-").otherwise("0")
    context = F.when(before.rlike(CUES[kind]), "+").when(before.rlike(r"(?:no|nr|id|isbn|version|#)[.:\x20]*$"), "-").otherwise("0")
    return F.concat(form, gazetteer, context)


def shape(value: Column) -> Column:
    """The value with digits as 9 and letters as a, repeats shortened."""
    return F.substring(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "a"), 1, 12)


def candidates(text: Column) -> Column:
    """Strict and loose spans of a text, loose ones only where no strict one lies."""
    none = F.array().cast(SPAN)
    clean = F.when(text.rlike(f"[{MARKS}]"), F.translate(text, MARKS, "\x03\x03")).otherwise(F.coalesce(text, F.lit("")))

    def spans(text: Column, kind: str, strict: bool) -> Column:
        found = matches(text, (STRICT if strict else LOOSE)[kind])
        found = F.filter(found, lambda m: valid(kind, m["value"])) if strict else found
        listed = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(strict).alias("strict"),
            (F.lit("") if strict else votes(kind, m["value"], m["before"])).alias("votes"),
            (F.lit("") if strict else shape(m["value"])).alias("shape"))).cast(SPAN)
        return F.when(text.rlike((HINTS if strict else LOOSE_HINTS)[kind]), listed).otherwise(none)

    def found(text: Column) -> Column:
        return F.struct(F.concat(*[spans(text, kind, True) for kind in KINDS]).alias("sure"),
                        F.concat(*[spans(text, kind, False) for kind in LOOSE]).alias("maybe"))

    def apart(spans: Column) -> Column:
        """Spans by start, without the loose ones that overlap a strict one."""
        ends = running(F.transform(spans, lambda s: F.when(s["strict"], s["end"])), F.greatest)
        starts = running(F.transform(spans, lambda s: F.when(s["strict"], s["start"])), F.least, -1)
        return named(F.struct(ends.alias("ends"), starts.alias("starts")), lambda x: F.filter(spans, lambda s, i: s["strict"] | ~(
            F.coalesce(F.get(x["ends"], i) > s["start"], F.lit(False)) | F.coalesce(F.get(x["starts"], i) < s["end"], F.lit(False)))))

    return named(clean, lambda text: named(found(text), lambda x: F.when(F.size(x["maybe"]) == 0, x["sure"]).otherwise(
        named(F.array_sort(F.concat(x["sure"], x["maybe"])), apart))))


def estimate(counts: list[Row]) -> dict[str, float]:
    """Beliefs by kind and vote pattern from ``rank, votes, n``, by expectation-maximisation.

    Each labeler has a rate of each vote for personal and for other spans."""
    beliefs = {(r.rank, r.votes): (1 + r.votes.count("+")) / (2 + len(r.votes) - r.votes.count("0")) for r in counts}
    for _ in range(ROUNDS):
        rates, prior = defaultdict(lambda: 0.5), defaultdict(lambda: 1.0)
        for r in counts:
            belief = beliefs[r.rank, r.votes]
            for true, part in ((True, belief), (False, 1 - belief)):
                prior[r.rank, true] += part * r.n
                for labeler, vote in enumerate(r.votes):
                    rates[r.rank, labeler, vote, true] += part * r.n
        for r in counts:
            like = {true: math.log(prior[r.rank, true]) + sum(
                math.log(rates[r.rank, i, vote, true] / (prior[r.rank, true] + 0.5)) for i, vote in enumerate(r.votes)) for true in (True, False)}
            beliefs[r.rank, r.votes] = 1 / (1 + math.exp(min(like[False] - like[True], 500)))
    return beliefs


def learn(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Log odds of each kind's vote patterns and shapes, learned from all ``docs``.

    What is collected has a row per kind, vote pattern and shape of at most 12 signs."""
    loose = docs.select(F.explode(F.filter(candidates(F.col(text_col)), lambda s: ~s["strict"])).alias("s")).select("s.rank", "s.votes", "s.shape")
    rows = loose.groupBy("rank", "votes", "shape").agg(F.count("*").alias("n")).collect()
    by_votes: dict = defaultdict(int)
    for r in rows:
        by_votes[r.rank, r.votes] += r.n
    beliefs = estimate([Row(rank=k, votes=v, n=n) for (k, v), n in by_votes.items()])
    personal, other, odds = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5), {}
    for r in rows:
        personal[r.rank, r["shape"]] += r.n * beliefs[r.rank, r.votes]
        other[r.rank, r["shape"]] += r.n * (1 - beliefs[r.rank, r.votes])
    for (rank, form), n in personal.items():
        odds[f"{rank}:{form}"] = math.log(n / other[rank, form])
    return odds


def find_personal_data(docs: DataFrame, odds: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``spans`` to each row: ``kind, start, end, strict``, by start, then kind.

    Offsets count code points, the end is exclusive. Strict spans always stay; others
    are kept if their learned log odds are positive. Null and empty texts have none.
    A column ``spans`` of ``docs`` is replaced.
    """
    known = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair]) if odds else F.create_map().cast("map<string,double>")
    kept = F.filter(candidates(F.col(text_col)), lambda s: s["strict"] | F.coalesce(
        F.try_element_at(known, F.concat(s["rank"].cast("string"), F.lit(":"), s["shape"])) > 0, F.lit(False)))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["strict"].alias("strict"))))
    return docs.withColumn("spans", F.transform(ordered, lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap are
    replaced together by the kind of the first."""
    def piece(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PART).cast("int")
        near = F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % PART + 1, end - start)

    def replaced(x: Column) -> Column:
        def shown(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(x["ends"], i - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(piece(x["parts"], before, s["start"]), F.lit("["), s["kind"], F.lit("]")))
        return F.concat(F.array_join(F.transform(spans, shown), ""), piece(x["parts"], F.element_at(x["ends"], -1), F.length(text)))

    # parts keep the way to a span short, however long the text is
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(named(F.struct(parts.alias("parts"), ends.alias("ends")), replaced))
