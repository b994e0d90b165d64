"""Strict JSON parsing that keeps every number as it is written.

The same rule decides whether a REST answer is usable while it is fetched, when its recorded
body is read, and what a panel file may hold: the whole text must be one JSON value, without
NaN or infinity. Of a key that is repeated in an object the last value counts. Half of a
surrogate pair, which no text can hold, becomes U+FFFD.
"""

from __future__ import annotations

import json


class Verbatim(str):
    """A part of a JSON text that is written out as it is."""


class NumberText(Verbatim):
    """A JSON number, as its text."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str | None) -> object:
    """The value of a JSON text, with numbers as :class:`NumberText`; ``ValueError`` for anything else."""
    if text is None:
        raise ValueError("no text")
    try:
        return json.loads(text, parse_int=NumberText, parse_float=NumberText, parse_constant=_refuse)
    except RecursionError as deep:
        raise ValueError("nested too deeply") from deep


def whole(text: str) -> str:
    """The text with U+FFFD for every half of a surrogate pair."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def as_text(value: object) -> str | None:
    """Text of a parsed value: a string's content, a number as written, JSON text for the rest, None for null."""
    if value is None:
        return None
    return whole(str(value) if isinstance(value, str) else _json(value))


def _json(value: object) -> str:
    """JSON text of a parsed value of any depth."""
    out: list[str] = []
    rest = [value]
    while rest:
        part = rest.pop()
        if isinstance(part, Verbatim):
            out.append(part)
        elif isinstance(part, dict):
            inside = [p for k, v in part.items() for p in (Verbatim(","), k, Verbatim(":"), v)]
            rest += [Verbatim("}"), *reversed(inside[1:]), Verbatim("{")]
        elif isinstance(part, list):
            inside = [p for v in part for p in (Verbatim(","), v)]
            rest += [Verbatim("]"), *reversed(inside[1:]), Verbatim("[")]
        else:
            out.append(json.dumps(part, ensure_ascii=False))
    return "".join(out)
