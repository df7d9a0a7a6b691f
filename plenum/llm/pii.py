"""Find and mask personal data and secrets in texts.

Regular expressions propose spans, checksums and ranges confirm them, and
words that stand nearby raise the score of a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import load, map_texts

#: Kinds that are always reported once confirmed, and kinds that need a high enough score.
BASE_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("iban", "secret", "id_number")
#: Characters before and behind a span in which context words count, what they add to a score, and the least score to report.
CONTEXT_CHARS, CONTEXT_BONUS, LEAST_SCORE = 40, 0.4, 0.6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive runs: a number that is no address is passed over once, not retried from each of its digits.
_IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[A-Fa-f0-9]{32,128}(?![A-Za-z0-9])")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")

#: Characters of an IBAN by country, without spaces.
IBAN_CHARS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

#: Words that make a nearby span of the kind likelier.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|konto|cuenta|compte|bank", re.I),
    "secret": re.compile(r"token|secret|api|key|password|auth", re.I),
    "id_number": re.compile(r"ssn|social|security|tax|passport|\bid\b", re.I),
}
#: Score of a confirmed span before its context counts.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "secret": 0.3, "id_number": 0.3}


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn checksum."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, looked up from each @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _iban_end(run: str) -> int:
    """Where the IBAN ends that ``run`` begins with, 0 if there is none.

    Words in capitals or numbers may follow it, so it ends where its country's
    length is reached, at a space or the end of the run. One try each keeps
    numbers that only look like one from passing by chance.
    """
    chars = IBAN_CHARS.get(run[:2], 0)
    end = next((i for i in range(chars, len(run) + 1) if i - run.count(" ", 0, i) == chars), 0)
    return end if end and run[end:end + 1] in ("", " ") and mod_97(run[:end].replace(" ", "")) else 0


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs without overlap; the search goes on right behind each, or behind the first word of a run without one."""
    m = _IBAN.search(text)
    while m:
        end = _iban_end(m[0])
        if end:
            yield m.start(), m.start() + end
        m = _IBAN.search(text, m.start() + (end or 4))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, by kind and start."""
    yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if "." in m[0] and all(len(x) <= 3 and int(x or 0) <= 255 for x in (x.lstrip("0") for x in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    yield from (("secret", *m.span()) for m in _SECRET.finditer(text))
    yield from (("id_number", *m.span()) for m in _ID_NUMBER.finditer(text))


def _has_context(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a context word of the kind stands shortly before or behind a span."""
    if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
        return True
    last = end + CONTEXT_CHARS
    behind = CONTEXT[kind].search(text, end, last + 1)  # one more, to see whether a word ends at the last character
    return behind is not None and behind.end() <= last


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of each span, by kind and start."""
    found = []
    for kind, start, end in _proposals(text):
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * _has_context(kind, text, start, end))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found.append((kind, start, end, score))
    return found


def mask(text: str) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first one names it."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda x: (x[1], -x[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` (array of kind, start, end, score) of each text.

    A null or empty text has no spans; repeated rows give repeated results.
    """
    keys = ("kind", "start", "end", "score")
    return map_texts(documents, lambda: lambda texts: {
        "spans": [[dict(zip(keys, s, strict=True)) for s in find_spans(t)] for t in texts],
    }, "spans array<struct<kind: string, start: int, end: int, score: double>>", id_col, text_col)


def masked(documents: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``documents`` with personal data masked in the text, its length updated where there is such a column.

    All other columns and null texts stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [t if t is None else mask(t) for t in batch[text_col].to_pylist()]
            new = {text_col: clean, length_col: [t if t is None else len(t) for t in clean]}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch[f.name]
                                              for f in batch.schema], schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)


def span_digests(documents: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans and the list of all spans of each document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(documents).select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                                           listed("spans").alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, to review before it is masked."""
    return span_digests(load(spark, folder, "documents"))
