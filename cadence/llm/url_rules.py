"""Allow and block URLs by pattern rules, indexed by their rarest literal token.

A URL is cut into tokens (runs of letters and digits). Each rule is filed under
the one of its literal tokens that the fewest URLs hold, so a URL runs only the
regular expressions of rules filed under its own tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import unused

MAX_RULES = 1_000_000           # every task holds the index
TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``kind`` host: ``text`` is a host and the start of a path, and fits the host
    and its subdomains. ``kind`` pattern: ``text`` may occur anywhere in a dot, the
    host and the path; ``*`` stands for any characters."""

    text: str
    verdict: str
    kind: str = "host"

    def regex(self) -> str:
        if self.kind == "host":
            return r"[^/]*\." + re.escape(self.text)
        return ".*" + ".*".join(map(re.escape, self.text.split("*")))

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds whole: those with a separator on
        either side; a host also starts at one."""
        text = "." + self.text if self.kind == "host" else self.text
        return [m[0] for m in TOKEN.finditer(text.lower())
                if 0 < m.start() and m.end() < len(text) and text[m.start() - 1] != "*" and text[m.end()] != "*"]


#: Parts of hosts and paths that mark spam, advertising and pages without prose.
PATTERNS = [UrlRule(text, "block", "pattern") for text in (
    ".spam-", ".casino-", ".casino.", "/casino/", ".free-bets.", ".adserver.", "/ads/", "/banner/", "/login/", "/cart/",
)]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


class RuleIndex:
    """Rules by rarest token; ``counts`` says how many URLs hold each token."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        for rule in rules:
            tokens = sorted(rule.tokens(), key=lambda t: (counts.get(t, 0), t))
            self.by_token[tokens[0] if tokens else ""].append(((rule.kind == "host", len(rule.text), rule.verdict == "block", rule.text), rule))
        self.compiled: dict[UrlRule, re.Pattern] = {}

    def fits(self, rule: UrlRule, subject: str) -> bool:
        """Expressions are compiled when a URL first needs them."""
        if rule not in self.compiled:
            self.compiled[rule] = re.compile(rule.regex(), re.DOTALL)
        return bool(self.compiled[rule].match(subject))

    def judge(self, host: str, path: str) -> UrlRule | None:
        subject = f".{host}{path}"
        held = {"", *TOKEN.findall(subject.lower())}
        fits = [(rank, rule) for token in held for rank, rule in self.by_token.get(token, ()) if self.fits(rule, subject)]
        return max(fits, key=lambda x: x[0])[1] if fits else None


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to each row.

    The longest fitting host rule decides and is named in ``rule``; without one the
    longest fitting pattern does and is named in ``pattern``; of equally long ones a
    blocking one. Without either the verdict is ``otherwise``, as for a null URL.
    Columns of ``pages`` with these names are replaced. At most ``MAX_RULES`` rules
    are taken; more raise a ``ValueError``.
    """
    rules = list(dict.fromkeys(rules))
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; every task holds all of them, so {MAX_RULES} is the limit")
    known = pages.sparkSession.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens()})], "token string")
    known = F.broadcast(known)              # bounded by MAX_RULES; a frequent token stays where it is
    tokens = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.col(url_col)), F.lit("[a-z0-9]+"), F.lit(0)))).alias("token"))
    counts = dict(map(tuple, tokens.join(known, "token").groupBy("token").count().collect()))
    index = RuleIndex(rules, counts)

    @F.pandas_udf("host string, path string, rule string, pattern string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for url in urls:
                host, path = host_and_path(url)
                rule = index.judge(host, path)
                named = {rule.kind: rule.text} if rule else {}
                rows.append((host, path, named.get("host"), named.get("pattern"), rule.verdict if rule else otherwise))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "pattern", "verdict"])

    results = ("host", "path", "rule", "pattern", "verdict")
    kept, found = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in results], unused("found", pages)
    return pages.select(*kept, judged(F.col(url_col)).alias(found)).select(*kept, *[F.col(f"{found}.{c}") for c in results])
