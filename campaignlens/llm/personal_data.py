"""Find personal data in texts.

Regular expressions propose spans, checksums and ranges confirm them, and words
near a span adjust its score.  Spans of well-marked kinds are certain enough by
themselves; the others count only with a fitting word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import map_rows


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Payment card numbers: every second digit from the right counts double."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """International bank account numbers: country and check digits moved to the end leave remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """``local@domain.tld``, searched from each @ outwards, so long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Length of the account numbers by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank account numbers, as long as their country has them, whatever capitals or digits follow.

    Those of countries not listed must fill the whole match.
    """
    match = ACCOUNT.search(text)
    while match:
        ends = [i for i, c in enumerate(match[0], 1) if c != " "]
        length = ACCOUNT_LENGTHS.get(match[0][:2], len(ends))
        found = match[0][: ends[length - 1]] if length <= len(ends) else ""
        valid = 15 <= length <= 34 and found and match[0][len(found) :][:1] in ("", " ") and mod_97(found.replace(" ", ""))
        if valid:
            yield match.start(), match.start() + len(found)
        match = ACCOUNT.search(text, match.start() + (len(found) if valid else 1))


#: Kind, pattern, check of a match, score alone, words that raise the score.  Account numbers have their own search.
RULES = [
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda m: all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m.split(".")), 0.6, "ip address server host login"),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), lambda m: 16 <= len(d := digits_of(m)) <= 19 and luhn(d), 0.7, "card visa mastercard credit debit payment karte carte tarjeta"),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda m: 8 <= len(digits_of(m)) <= 15, 0.7, "phone call tel mobile fax telefon téléphone teléfono"),
    ("iban", None, None, 0.8, "iban bank account konto compte cuenta"),
    ("local_phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"), lambda m: True, 0.3, "phone call tel mobile fax telefon téléphone teléfono"),
    ("social_security", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), lambda m: m[:3] not in ("000", "666") and m[0] != "9" and m[4:6] != "00" and m[7:] != "0000", 0.3, "ssn social security"),
]
KINDS = ["email", *(rule[0] for rule in RULES)]
ENOUGH, RAISE, NEAR = 0.5, 0.3, 40
WORDS = re.compile(r"[^\W\d_]+")


def find_spans(text: str) -> list[Span]:
    """Personal data in a text, by kind in the order of ``KINDS``, then by start."""
    found = [Span("email", start, end, 0.9) for start, end in emails(text)]
    for kind, pattern, check, score, context in RULES:
        for start, end in (m.span() for m in pattern.finditer(text) if check(m[0])) if pattern else accounts(text):
            near = text[max(0, start - NEAR) : end + NEAR].lower()
            total = min(1.0, score + RAISE * bool(set(context.split()) & set(WORDS.findall(near))))
            if total >= ENOUGH:
                found.append(Span(kind, start, end, round(total, 2)))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document its ``doc_id`` and ``spans`` (kind, start, end, score), in code points, end exclusive.

    NULL and empty texts have no spans.  Repeated rows stay; other columns are ignored.
    """
    return map_rows(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        lambda ids, texts: (ids, [[span._asdict() for span in find_spans(text)] for text in texts]),
        "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>",
    )


def mask(text: str) -> str:
    """The text with ``<kind>`` in place of each span; of overlapping spans the first, then the longest, names it."""
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += text[done : span.start], f"<{span.kind}>"
        done = max(done, span.end)
    return "".join(parts) + text[done:] if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same documents with personal data masked in ``text``; NULL texts stay NULL."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", masked("text"))
