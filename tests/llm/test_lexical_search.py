"""Ranked search for many items, against a plain score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelyze.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    with_terms = sum(1 for _, c in counted if c)
    all_terms = sum(sum(c.values()) for _, c in counted)
    asked: dict[int, set] = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = Counter()
    for item, item_terms in asked.items():
        held = {t: sum(1 for _, c in counted if t in c) for t in item_terms}
        scored = []
        for doc, c in counted:
            m = 100 - 90 + 90 * sum(c.values()) * with_terms // max(1, all_terms)
            score = sum(
                math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in item_terms
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:k], 1):
            out[item, rank, doc, -score] += 1
    return out


@pytest.fixture(scope="module")
def tables() -> tuple[list, list]:
    draw = random.Random(3)
    words = [a + b for a in ("ka", "LO", "mi", "é", "7") for b in ("ra", "to", "ß", "n", "vi", "lem", "日")]

    def prose(count: int) -> str:
        return "".join(draw.choice(words[: draw.randrange(2, 35)]) + draw.choice(" .,_\n") for _ in range(count))

    docs = [(i, prose(draw.randrange(1, 80))) for i in range(300)] + [(1000 + i, "kara kato") for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " ._\n"), (2003, prose(30_000)), (7, "kara again"), (None, "kara")]
    items = [(i, prose(12)) for i in range(25)] + [(100, "kara"), (100, "kato, KATO"), (101, None), (102, ""), (103, "unheard"), (None, "kara"), (104, "kara")]
    return docs, items


@pytest.mark.parametrize(("k", "entries"), [(10, lexical_search.INDEX_ENTRIES), (3, 20), (1000, 50)])
def test_best_documents_equal_a_full_ranking(spark, tables, k, entries):
    docs, items = tables
    doc_table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(7)
    item_table = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, score int")
    got = lexical_search.rank_documents(doc_table, item_table, k=k, index_entries=entries)
    assert got.schema["item_id"].dataType == item_table.schema["item_id"].dataType
    assert Counter(map(tuple, got.collect())) == expected(docs, items, k)


def test_empty_tables_give_nothing(spark):
    some = spark.createDataFrame([(1, "kara")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(some.where("false"), items).count() == 0
    assert lexical_search.rank_documents(some, items.where("false")).count() == 0
