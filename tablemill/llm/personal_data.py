"""Personal data in texts: patterns propose, checksums confirm, context scores.

Mail addresses, IP addresses, payment cards, phone numbers and bank accounts are
proposed by regular expressions.  Cards must pass the Luhn check and accounts the mod-97 check.  Words
shortly before a span raise or lower its score; they never remove a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone", "iban")
#: The kinds every scan reports, in the order in which spans with one start are listed.
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                  ("end", pa.int32()), ("score", pa.float64())]))

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A digit with none before it: long runs of digits are tried once, not from each digit.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

#: How sure a span is without context, and what a word before it adds.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_CHARS = 40
CONTEXT = {
    "email": (re.compile(r"mail|contact|kontakt|correo|courriel", re.I), 0.1),
    "ip": (re.compile(r"\bip\b|address|host|server|adresse", re.I), 0.3),
    "card": (re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I), 0.2),
    "phone": (re.compile(r"phone|call|tel|mobil|fax|whatsapp", re.I), 0.3),
    "iban": (re.compile(r"iban|account|bank|konto|compte|cuenta", re.I), 0.1),
}
DOUBTFUL = re.compile(r"version|release|example|sample|test", re.I)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """All confirmed spans of a text, kind by kind."""
    last = 0
    for found in DOMAIN.finditer(text):
        # The local part is the run of allowed characters before the sign.
        start = found.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            last = found.end()
            yield "email", start, last
    for found in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(number := _digits(found[0])) <= 19 and luhn(number):
            yield "card", *found.span()
    for found in PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield "phone", *found.span()
    for found in ACCOUNT.finditer(text):
        if mod97(found[0].replace(" ", "")):
            yield "iban", *found.span()


def score(text: str, kind: str, start: int) -> float:
    before = text[max(0, start - CONTEXT_CHARS):start]
    helpful, gain = CONTEXT[kind]
    value = PRIOR[kind] + gain * bool(helpful.search(before)) - 0.3 * bool(DOUBTFUL.search(before))
    return round(min(1.0, max(0.0, value)), 3)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = {kind: k for k, kind in enumerate(KINDS)}
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = sorted(proposed(text), key=lambda span: (span[1], order[span[0]]))
            rows.append([{"kind": kind, "start": start, "end": end, "score": score(text, kind, start)}
                         for kind, start, end in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS_TYPE)],
                                         names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, by start and kind.

    Starts and ends count code points, the end is exclusive.  A null or empty text has no spans.
    Repeated rows and rows with a null ``doc_id`` are kept; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, spans {SPANS}")


def span_list(spans):
    """Spans as one string, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the base spans for all ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"),
                        F.array_max(F.transform("spans", lambda x: x.score)).alias("top_score"))
