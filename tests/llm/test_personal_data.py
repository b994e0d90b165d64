"""Personal data in texts, against plain regular expressions. All names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from panelyze.llm import personal_data
from panelyze.llm.personal_data import KINDS, find_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right_check_digit(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def expected(text: str | None) -> list[tuple]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and right_check_digit(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), m.end()))
    return sorted(found)


def base(text: str | None) -> list[tuple]:
    return [tuple(s) for s in find_spans(text) if s.kind < 4]


ODD = [
    None,
    "",
    "a@b@c.org@d.com x@.y z@y.",
    "1.2.3.4.5.6.7.8 999.1.1.1.1 0001.02.3.4 1.2..3.4.5.6 12.34.56.78.",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111",
    "+1 (202) 555-0100 +12345 ++49 30 1234567--8 +1.2.3.4.5.6.7.8.9.0",
    "née.é+x@exämple.org 👩‍👧 me@here.example.org",
]


def test_base_kinds_equal_plain_patterns():
    draw = random.Random(4)
    pieces = ["1", "23", "4111111111111111", ".", "..", "@", "+", "-", " ", "  ", "a", "é", "x.y", "(", ")", "7.7", "0255", "256", "org"]
    texts = ODD + ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(20_000)]
    for text in texts:
        assert base(text) == expected(text), text


def test_long_runs_take_time_in_proportion():
    size = 1_000_000
    for piece in ("1", "a@", "1.", "1 ", "+1", "a.", "-", "://", "token 1", "a"):
        find_spans(piece * (size // len(piece)) + "@")


def kinds(text: str) -> list[tuple[str, str]]:
    return [(KINDS[s.kind], text[s.start : s.end]) for s in find_spans(text)]


def test_addresses_and_accounts_are_added():
    assert kinds("see https://me:pw@host.example/a?b=1), then.") == [("url", "https://me:pw@host.example/a?b=1"), ("email", "pw@host.example")]
    assert kinds("IBAN: DE89 3704 0044 0532 0130 00 OK") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert kinds('token = "12ab34cd56"; accounting 123456; account no. 99-123456') == [("account", "12ab34cd56"), ("account", "99-123456")]
    assert kinds("number 4111111111111112") == [("account", "4111111111111112")]
    assert kinds("The account was closed in 2020, for 3.50 a month.") == []


def test_spans_and_masks_of_a_table(spark):
    rows = [(i, t, "x", 5) for i, t in enumerate([*ODD, ODD[2]])] + [(None, "me@here.example.org!", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string, n_chars long").repartition(3)
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in row["personal_data"]] == [tuple(s) for s in find_spans(row["text"])]
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[None] == ("<email>!", 8)
    assert masked[0] == (None, None)
    assert masked[6][0] == "née.é+x@exämple.org 👩‍👧 <email>"
    assert personal_data.find_personal_data(docs.where("false")).count() == 0
