"""Find personal data in texts: mail and web addresses, network addresses, card, phone and account numbers.

One Aho-Corasick automaton looks for anchors, short strings that every piece of personal data
has: an at-sign, a scheme, two neighbouring digits, or a cue such as "account". A small parser
for each kind then expands from the anchor to both sides and validates what it found. Text
without anchors, which is nearly all of it, is passed over at the automaton's speed, and every
parser moves forward only, so the time is in proportion to a text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.decontaminate import lower_ascii

#: What is found, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Words (lower case) that announce an account number or another identifier.
CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "customer id", "user id", "login", "password", "token", "api key", "api_key", "secret")

_DIGITS = "0123456789"
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_REST = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"'`{}|\\^]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
#: What may stand between a cue and its identifier, and the identifier.
_GAP = re.compile(r"[\s:=#\"'.]{1,8}(?:(?:number|no|nr|id|is)\b[\s:=#\"'.]{1,8})?", re.IGNORECASE)
_IDENTIFIER = re.compile(r"[A-Za-z0-9]+(?:[-_/][A-Za-z0-9]+)*")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(text: str, at: int) -> int:
    """Where the international account number at ``at`` ends, by its check digits; ``at`` if none starts there."""
    found = _IBAN.match(text, at)
    groups = found[0].split(" ") if found else []
    while groups:
        plain = "".join(groups)
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return at + len(" ".join(groups))
        groups.pop()  # capitals that follow the number
    return at


@cache
def _anchors() -> ahocorasick.Automaton:
    """All anchors, each with its kind and length."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("scheme", 3))
    for d in _DIGITS:
        found.add_word(f"+{d}", ("phone", 2))
    for a, b in product(_DIGITS, repeat=2):
        found.add_word(f"{a}.{b}", ("ip", 3))
        for gap in ("", " ", "-"):
            found.add_word(f"{a}{gap}{b}", ("card", 2 + len(gap)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


class Parser:
    """Expands anchors of one text, which come in order, to spans.

    ``done`` has, per kind of anchor, the place up to which the text belongs to earlier ones.
    """

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys(("email", "ip", "card", "phone", "scheme", "cue"), 0)

    def _before(self, kind: str, at: int, allowed: str) -> int:
        """Where the run of allowed characters that ends at ``at`` starts."""
        done = self.done[kind]
        return done + len(self.text[done:at].rstrip(allowed))

    def email(self, at: int, end: int) -> Iterator[Span]:
        start, domain = self._before("email", at, _LOCAL), _DOMAIN.match(self.text, end)
        self.done["email"] = end
        if start < at and domain:
            self.done["email"] = domain.end()
            yield Span(start, 0, domain.end())

    def ip(self, at: int, end: int) -> Iterator[Span]:
        dot = at + 1
        start = self._before("ip", dot, _DIGITS)
        found = _IP_REST.match(self.text, start) if start < dot else None
        self.done["ip"] = found.end() if found else dot + 1
        if found and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found[0].split(".")):
            yield Span(start, 1, found.end())

    def card(self, at: int, end: int) -> Iterator[Span]:
        found = _CARD.match(self.text, at)
        self.done["card"] = found.end()
        if found.end() - at >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                # A number of this length with another check digit is an account number.
                yield Span(at, 2 if luhn(digits) else 5, found.end())

    def phone(self, at: int, end: int) -> Iterator[Span]:
        found = _PHONE.match(self.text, at)
        if found and 10 <= sum(found[0].count(d) for d in _DIGITS) <= 15:
            yield Span(at, 3, found.end())

    def scheme(self, at: int, end: int) -> Iterator[Span]:
        start = self._before("scheme", at, _LETTERS)
        address = _ADDRESS.match(self.text, end) if start < at else None
        self.done["scheme"] = end
        if address:
            stop = end + len(address[0].rstrip(".,;:!?)]*"))
            self.done["scheme"] = address.end()
            if stop > end:
                yield Span(start, 4, stop)

    def cue(self, at: int, end: int) -> Iterator[Span]:
        self.done["cue"] = end
        gap = _GAP.match(self.text, end)
        if gap and not self.text[at - 1 : at].isalnum():
            start, stop = gap.end(), iban(self.text, gap.end())
            if stop == start and (found := _IDENTIFIER.match(self.text, start)):
                stop = found.end()
            if stop >= start + 6 and sum(c in _DIGITS for c in self.text[start:stop]) >= 4:
                self.done["cue"] = stop
                yield Span(start, 5, stop)


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a text, by start and then by kind."""
    if not text:
        return []
    parser, found = Parser(text), set()
    done = parser.done
    for last, (kind, length) in _anchors().iter(lower_ascii(text)):
        at = last + 1 - length
        if at + (kind == "ip") >= done[kind]:
            found.update(getattr(parser, kind)(at, last + 1))
    return sorted(found)


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``, the kind, start and end of every piece of personal data in ``text``.

    Kinds are those of ``KINDS``. Places count code points, ends are exclusive, and spans are listed by
    start and then by kind; spans of different kinds can overlap, as with a mail address in a web
    address. Card numbers need 14 to 19 digits and a right check digit; without that, and after cues
    such as "account", numbers count as accounts.

    Null and empty texts have none. Other columns are kept, and one named as the new one is replaced;
    repeated rows are reported each, and an empty table gives an empty result.
    """

    @F.pandas_udf(_SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_spans(t)] for t in texts], dtype=object)

    return docs.withColumn("personal_data", spans("text"))


def masked(text: str | None) -> str | None:
    """The text with the kind's name in place of each piece of personal data; the first of overlapping ones counts."""
    kept, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            kept += [text[at : span.start], f"<{KINDS[span.kind]}>"]
        at = max(at, span.end)
    return "".join([*kept, text[at:]]) if at else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``<email>``, ``<phone>`` and so on in place of personal data; other texts stay as they are.

    Nulls stay null. ``n_chars``, where there is one, is kept in step.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    changed = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed
