"""URL verdicts by pattern rules that are found through their rarest token.

Running every rule's regular expression on every URL costs rules x URLs. Here
each rule is filed under the rarest literal token it contains; a URL's own
tokens fetch the few rules that can match, and only those run."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile("[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """`text` is `host/path-prefix`, which fits the host and all its subdomains,
    or, when it starts with `*`, a piece of the URL with `*` for any characters."""

    text: str
    verdict: str

    @property
    def anywhere(self) -> bool:
        return self.text.startswith("*")

    @property
    def regex(self) -> str:
        body = ".*".join(map(re.escape, self.text.strip("*").split("*")))
        return f"(?s).*{body}" if self.anywhere else rf"(?s)(?:[^/]*\.)?{body}"

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every fitting URL contains as whole tokens."""
        last = len(self.text)
        return [m[0] for m in TOKEN.finditer(self.text)
                if m.end() < last and self.text[m.end()] != "*" and (m.start() == 0 or self.text[m.start() - 1] != "*")]


#: Sections and files that hold no prose; they decide where no host rule fits.
SECTION_RULES = tuple(Rule(f"*{x}", "block") for x in (
    "/wp-login.", "/wp-admin/", "/cart/", "/checkout/", "/login/", "/signup/", "/adserver/", "/doubleclick/",
    ".exe", ".zip", ".apk", ".torrent"))


def url_parts(url):
    """(host, path) columns. The host runs from the first `://` to `/`, `?`, `#` or
    the end, with A-Z in lower case; the path from there to `?`, `#` or the end.
    Both are empty for a null URL or one without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def token_index(rules: Sequence[Rule], counts: dict[str, int]) -> tuple[dict[str, list[int]], list[int]]:
    """Each rule's position under its rarest token; those without a token."""
    index: dict[str, list[int]] = {}
    loose: list[int] = []
    for i, rule in enumerate(rules):
        if rule.tokens:
            index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(i)
        else:
            loose.append(i)
    return index, loose


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], sections: Sequence[Rule] = SECTION_RULES,
                 default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of `pages`: key, host, path, rule, verdict, section.

    The longest fitting rule of `rules` decides and stands in `rule`. Where none
    fits, `rule` is null and the longest fitting one of `sections` decides and
    stands in `section`, or else `default`. Repeated rows give repeated results;
    a null or odd URL has an empty host and path, which no host rule fits.
    `rules` is configuration: it is sent to every task."""
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    every = [*rules, *sections]
    wanted = sorted({t for r in every for t in r.tokens})
    found = (rows.select(F.explode(F.array_distinct(F.regexp_extract_all(
                 F.concat("host", "path"), F.lit("([A-Za-z0-9]+)")))).alias("token"))
             .where(F.col("token").isin(wanted)).groupBy("token").count().collect())
    index, loose = token_index(every, {r["token"]: r["count"] for r in found})
    tests = [re.compile(r.regex) for r in every]

    @F.pandas_udf("rule string, section string, verdict string")
    def judge(where: pd.Series) -> pd.DataFrame:
        out = []
        for text in where:
            near = {i for t in TOKEN.findall(text) for i in index.get(t, ())}.union(loose)
            fits = [i for i in near if tests[i].match(text)]
            best = max(fits, key=lambda i: (i < len(rules), len(every[i].text), -i), default=None)
            if best is None:
                out.append((None, None, default))
            else:
                rule = every[best]
                out.append((rule.text, None, rule.verdict) if best < len(rules) else (None, rule.text, rule.verdict))
        return pd.DataFrame(out, columns=["rule", "section", "verdict"])

    return (rows.withColumn("judged", judge(F.concat("host", "path")))
            .select(key, "host", "path", "judged.rule", "judged.verdict", "judged.section"))
