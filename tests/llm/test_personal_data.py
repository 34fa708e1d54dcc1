"""Personal data spans against a direct search; all data in these texts are made up."""

import random
import re

from tablemill.llm.personal_data import BASE_KINDS, find_personal_data, luhn, mod97, proposed

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def expected(text):
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            number = re.sub(r"\D", "", found[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in found[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(number) <= 19 and luhn(number), "phone": 10 <= len(number) <= 15}[kind]:
                yield kind, *found.span()


def test_base_spans_equal_a_direct_search():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "42", "255", "300", "007", "4111111111111111", "4111 1111 1111 1111",
              "+49 (30) 1234-5678", "x@y.org", "é", "١", "(", "\n", "_%", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert [span for span in proposed(text) if span[0] in BASE_KINDS] == list(expected(text)), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "@" * 100_000, "1." * 100_000, "+1" * 50_000):
        list(proposed(text))


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_context_raises_the_score_and_odd_rows_are_kept(spark):
    rows = [(1, "server address 10.0.0.1", 0), (2, "10.0.0.1", 0), (3, None, 0), (None, "", 0),
            (4, "konto GB82 WEST 1234 5698 7654 32", 0)]
    found = {r.doc_id: r.spans for r in find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()}
    assert found[1][0].score > found[2][0].score and found[3] == found[None] == []
    assert [(s.kind, s.start, s.end) for s in found[4]] == [("iban", 6, 33)]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
