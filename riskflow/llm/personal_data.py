"""Personal data in texts: an Aho-Corasick automaton finds anchors, small parsers expand them to exact boundaries."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a count of their own; the parsers for them follow fixed grammars.
COUNTED = ("email", "ip", "card", "phone")
#: Words that announce an account number, which may hold letters; they count in upper and lower case.
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte")
KINDS = (*COUNTED, "account", "login")

SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_spans long"

NUMBER_CHARS = frozenset("0123456789+ ().-")
NUMBER_RUN = re.compile(r"[0-9+ ().-]*")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: As few label words as possible, since NO also starts Norwegian account numbers.
ACCOUNT = re.compile(r"(?:[ .:#]|(?i:number|no|nr)){1,12}?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9][0-9-]{6,32}[0-9])(?![A-Za-z0-9])")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")

Span = tuple[int, int, int]


def anchors() -> ahocorasick.Automaton:
    """At-signs, digits, address schemes and account cues, each with the parser that it calls for."""
    found = ahocorasick.Automaton()
    cues = ["".join(letters) for cue in CUES for letters in product(*zip(cue, cue.upper()))]
    for text, parser in [("@", "email"), ("://", "login"), *((d, "number") for d in "0123456789"), *((c, "account") for c in cues)]:
        found.add_word(text, (parser, len(text)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses, cards and phone numbers inside one run of number characters."""
    for run in DOTTED.finditer(text, start, end):
        parts = [m.span() for m in DIGITS.finditer(text, *run.span())]
        for four in (parts[i : i + 4] for i in range(0, len(parts) - 3, 4)):
            values = [text[a:b].lstrip("0") for a, b in four]
            if all(len(v) <= 3 and int(v or 0) <= 255 for v in values):
                yield 1, four[0][0], four[3][1]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for match in pattern.finditer(text, start, end):
            digits = "".join(DIGITS.findall(match.group()))
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                yield kind, *match.span()


def find(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans (kind, start, end) of a text in code points, ordered by kind, then start."""
    spans, email_end, number_end = [], 0, 0
    for last, (parser, length) in automaton.iter(text):
        if parser == "number" and last >= number_end:
            start = last
            while start > number_end and text[start - 1] in NUMBER_CHARS:
                start -= 1
            number_end = NUMBER_RUN.match(text, last).end()
            spans += numbers(text, start, number_end)
        elif parser == "email":
            start = last
            while start > email_end and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                email_end = domain.end()
                spans.append((0, start, email_end))
        elif parser == "account" and (match := ACCOUNT.match(text, last + 1)):
            spans.append((4, *match.span(1)))
        elif parser == "login" and (match := LOGIN.match(text, last - length + 1)):
            spans.append((5, *match.span(1)))
    return sorted(spans)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of e-mail and IP addresses, payment cards and phone numbers, and all spans.

    Spans are written kind:start:end in code points, end exclusive. Account numbers after a cue word and logins inside
    URLs are found besides the counted kinds, whose spans alone enter base_sha256. A null or empty text has no spans;
    repeated rows are searched one by one; an empty table gives an empty table.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find(text, automaton)
                base = [s for s in spans if s[0] < len(COUNTED)]
                counts = [sum(s[0] == kind for s in base) for kind in range(len(COUNTED))]
                rows.append((*counts, sha256(written(base).encode()).hexdigest(), written(spans), len(spans)))
            found = pd.DataFrame(rows, columns=names[1:], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), found], axis=1)

    names = [column.split()[0] for column in SCHEMA.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(search, SCHEMA)
