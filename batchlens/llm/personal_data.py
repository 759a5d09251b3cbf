"""Personal data in free text: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "short_card")
"""Order of kinds in span lists; the last two are accepted by checksum and score only."""

BASE_KINDS = KINDS[:4]

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
"""Countries by the length that they prescribe for an account number."""

IBAN_REST = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{size - 4}}}") for size, names in IBAN_COUNTRIES.items() for country in names.split()
}
OTHER_IBAN_REST = re.compile(r"(?:\x20?[A-Z0-9]){11,30}\b")
"""For countries without a known length: all that follows."""

CONTEXT = {
    "email": ("mail", "contact", "correo", "kontakt"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "visa", "credit", "carte", "karte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "short_card": ("card", "amex", "credit", "carte", "karte", "tarjeta"),
}
"""Words that make a span of a kind more likely when they stand nearby."""

ROWS_AT_ONCE = 256
CONTEXT_CHARS = 40
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "short_card": 0.4}
CONTEXT_BONUS = 0.2
ACCEPTED = 0.5


def passes_luhn(digits: str) -> bool:
    """Luhn checksum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Checksum of international bank account numbers."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # A local part holds no @, so it is the longest run of its characters before one.
    free = 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        crossing = text.rfind("@", free, at)
        free = max(free, crossing + 1)
        begin = free + len(text[free:at].rstrip(LOCAL_CHARS))
        if begin < at:
            yield begin, match.end()
            free = match.end()
        else:
            free = at + 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for start in IBAN_START.finditer(text):
        if start.start() >= free:
            rest = IBAN_REST.get(start[1], OTHER_IBAN_REST).match(text, start.end())
            if rest and passes_mod97((start[0] + rest[0]).replace(" ", "")):
                free = rest.end()
                yield start.start(), free


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of all personal data, by kind and start.

    Takes time linear in the text.  Spans of different kinds may overlap.
    """
    found: list[tuple[str, int, int]] = []
    if "@" in text:
        found += [("email", a, b) for a, b in _emails(text)]
    if "." in text:
        found += [
            ("ip", *m.span())
            for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))
        ]
    cards: dict[str, list] = {"card": [], "short_card": []}
    several_digits = False
    for m in DIGITS.finditer(text):
        several_digits = True
        a, b = m.span()
        if b - a >= 13:
            digits = text[a:b].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                kind = "card" if len(digits) >= 16 else "short_card"
                cards[kind].append((kind, a, b))
    found += cards["card"]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    if several_digits:
        found += [("iban", a, b) for a, b in _ibans(text)]
    found += cards["short_card"]
    scored = []
    for kind, a, b in found:
        near = text[max(0, a - CONTEXT_CHARS) : a].lower() + " " + text[b : b + CONTEXT_CHARS].lower()
        bonus = CONTEXT_BONUS if any(w in near for w in CONTEXT[kind]) else 0.0
        score = min(1.0, BASE_SCORE[kind] + bonus)
        if kind in BASE_KINDS or score >= ACCEPTED:
            scored.append((kind, a, b, round(score, 2)))
    return scored


def mask_spans(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join(out) + text[at:]


SPAN = "array<struct<kind: string, start: int, end: int, score: double>>"
SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def _scan(masked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(begin, ROWS_AT_ONCE)
                texts = batch.column(0).to_pylist()
                found = [find_spans(text) if text else [] for text in texts]
                spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in mine] for mine in found]
                clean = [mask_spans(text, mine) if mine else text for text, mine in zip(texts, found)] if masked else []
                columns = [pa.array(clean, pa.string())] if masked else []
                yield pa.RecordBatch.from_arrays(
                    [*columns, *batch.columns[1:], pa.array(spans, SPAN_TYPE)],
                    [*batch.schema.names[0 if masked else 1 :], "spans"],
                )

    return run


def find_personal_data(docs: DataFrame, text_col: str = "text", masked: bool = False) -> DataFrame:
    """Adds ``spans`` to the rows of ``docs``: kind, start, end (code points, end exclusive) and score.

    With ``masked`` the text column stays, each span replaced by its kind;
    otherwise the text column is left out.  Null and empty texts have no
    spans, repeated rows get equal ones, and a column named ``spans`` is
    replaced.  An empty table stays empty.
    """
    others = [f for f in docs.schema.fields if f.name not in (text_col, "spans")]
    source = docs.select(text_col, *[F.col(f"`{f.name}`") for f in others])
    text = [StructField(text_col, StringType())] if masked else []
    spans = StructType.fromDDL(f"spans {SPAN}").fields
    return source.mapInArrow(_scan(masked), StructType([*text, *others, *spans]))


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Per document: counts of the four base kinds, a digest of their spans, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.expr(f"sha2({joined.format(base)}, 256)").alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
        F.expr("transform(spans, s -> s.score)").alias("scores"),
    )
