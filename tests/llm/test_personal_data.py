"""Personal data spans: the plain patterns applied directly, made-up numbers, and odd rows."""

from __future__ import annotations

import random
import re

from batchlens.llm.personal_data import find_personal_data, find_spans, mask_spans, passes_luhn, passes_mod97


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The base kinds by their defining patterns, without any shortcut."""
    def digits(s: str) -> str:
        return re.sub("[^0-9]", "", s)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m.group())]


def base(text: str) -> list[tuple[str, int, int]]:
    return [s[:3] for s in find_spans(text) if s[0] in ("email", "ip", "card", "phone")]


def test_base_kinds_follow_their_patterns_on_random_strings():
    # Made up for the test: random strings over the characters that the patterns care about.
    rng = random.Random(5)
    for size in (5, 12, 30, 60):
        for _ in range(4000):
            text = "".join(rng.choices("0012345a@@..+-- ()é%\n", k=size))
            assert base(text) == plain_spans(text), text
    # Single digits between marks, so that no two stand together.
    for _ in range(8000):
        text = "".join(rng.choice("0189") + rng.choice(["."] * 6 + [" x ", ".+", " +"]) for _ in range(rng.randint(3, 14)))
        assert base(text) == plain_spans(text), text
    assert base("resolver 8.8.8.8") == [("ip", 9, 16)]


def test_valid_numbers_are_found_between_words():
    # Made-up examples with valid checksums.
    text = "é pay 4111 1111 1111 1111 or mail a.b@c.example.org, +1 (555) 010-9999 at 10.0.0.255"
    assert base(text) == plain_spans(text)
    assert [s[0] for s in find_spans(text)] == ["email", "ip", "card", "phone"]


def test_checksums_and_context():
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765431")
    iban = "send to GB82 WEST 1234 5698 7654 32 today"  # a public example number
    assert ("iban", 8, 35) in [s[:3] for s in find_spans(iban)]
    # Fifteen digits count only beside a word that speaks of cards.
    assert [s[0] for s in find_spans("amex 378282246310005")] == ["short_card"]
    assert find_spans("code 378282246310005") == []
    plain, near = find_spans("4111111111111111"), find_spans("my card 4111111111111111")
    assert plain[0][3] < near[0][3]


def test_account_numbers_end_where_their_country_says():
    # Public example numbers, in sentences made up for the test.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    for text, want in (
        (f"{german} BIC COBADEFFXXX", [german]),
        (f"{german} 2024 EUR 15", [german]),
        (f"{british} {german} {british}X", [british, german, british]),
        (f"REF AB12 {german}", [german]),
        ("DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX", []),
    ):
        assert [text[a:b] for kind, a, b, _ in find_spans(text) if kind == "iban"] == want, text
    text = f"pay to {german} BIC COBADEFFXXX"
    assert mask_spans(text, find_spans(text)) == "pay to <IBAN> BIC COBADEFFXXX"


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "@" * 200_000, "+1" + " " * 300_000, "a.b@" * 50_000, "DE89 " * 60_000):
        find_spans(text)


def test_masking_merges_overlaps():
    assert mask_spans("x 12345 y", [("card", 2, 6, 1.0), ("phone", 4, 7, 1.0)]) == "x <CARD> y"


def test_odd_rows(spark):
    rows = [(1, None, "s"), (2, "", None), (None, "a@b.cc", "t"), (3, "a@b.cc", "t"), (3, "a@b.cc", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id, len(r.spans)) for r in find_personal_data(docs).collect()), key=str)
    assert got == [(1, 0), (2, 0), (3, 1), (3, 1), (None, 1)]
    masked = {r.text for r in find_personal_data(docs, masked=True).collect()}
    assert masked == {None, "", "<EMAIL>"}
    assert find_personal_data(docs.limit(0)).count() == 0
