"""Rank all documents for many text items at once, with the items as the index.

An inverted index over the items' terms is small, so every task can hold it. The documents
stream past: each is reduced to counts of the terms that items have, the counts are looked up
in the index, and every item keeps a heap of its best documents so far. The heaps of all tasks
are merged at the end. No document is ever compared with an item that shares no term with it.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.llm.decontaminate import lower_ascii
from panelyze.llm.tables import land

#: A term: a run of letters and digits, every character outside ASCII included. Texts are lower-cased (A-Z) first.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Terms of items (counted once an item) in one index; more items take further passes over the documents.
INDEX_ENTRIES = 200_000
#: Scores and index entries that a task works on at once.
CELLS = 1_000_000


def terms(text: str | None) -> list[str]:
    return TERM.findall(lower_ascii(text)) if text else []


class ItemIndex:
    """For every term, the items that have it; weights follow once the terms' documents are counted."""

    def __init__(self, items: list[tuple[str, set[str]]]):
        self.ids = [item for item, _ in items]
        self.term_ids: dict[str, int] = {}
        having: list[list[int]] = []
        for place, (_, item_terms) in enumerate(items):
            for term in sorted(item_terms):
                t = self.term_ids.setdefault(term, len(having))
                if t == len(having):
                    having.append([])
                having[t].append(place)
        self.count = np.array([len(h) for h in having], dtype=np.int64)
        self.first = np.cumsum(self.count) - self.count
        self.items = np.array([place for h in having for place in h], dtype=np.int64)

    def weigh(self, with_terms: int, all_terms: int, having: dict[int, int]) -> None:
        """Set the size of the corpus, and weights that fall with the number of documents having a term."""
        self.with_terms, self.all_terms = with_terms, max(1, all_terms)
        held = [having.get(t, 0) for t in range(len(self.count))]
        self.weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * h + 1))) for h in held], dtype=np.int64)

    def scores(self, lengths: np.ndarray, sizes: np.ndarray, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores, one row a document and one column an item.

        ``lengths`` are the documents' terms with repeats; ``found`` and ``times`` hold, one document
        after the other, the terms that items have and their counts, ``sizes`` of them for each.
        """
        damping = 10 + 90 * lengths * self.with_terms // self.all_terms
        doc = np.repeat(np.arange(len(sizes)), sizes)
        part = self.weight[found] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
        count = self.count[found]
        before = np.cumsum(count) - count
        entry = np.arange(count.sum()) + np.repeat(self.first[found] - before, count)
        cell = np.repeat(doc * len(self.ids), count) + self.items[entry]
        # Sums stay far below 2**53, so doubles hold them exactly.
        summed = np.bincount(cell, weights=np.repeat(part, count), minlength=len(sizes) * len(self.ids))
        return summed.astype(np.int64).reshape(len(sizes), len(self.ids))


def _indexes(items: DataFrame, most_entries: int) -> Iterator[ItemIndex]:
    """Indexes over blocks of items, each of a bounded number of entries (or one longer item)."""
    rows = items.select(F.col("item_id").cast("string").alias("id"), "text").where("id is not null").orderBy("id").toLocalIterator()
    block: list[tuple[str, set[str]]] = []
    size = 0
    for row in rows:
        found = set(terms(row["text"]))
        if block and block[-1][0] == row["id"]:
            size += len(found - block[-1][1])
            block[-1][1].update(found)
            continue
        if size and size + len(found) > most_entries:
            yield ItemIndex(block)
            block, size = [], 0
        block.append((row["id"], found))
        size += len(found)
    if size:
        yield ItemIndex(block)


def _term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Per document: its number of terms, and the counts of those that items have."""
    shared = docs.sparkSession.sparkContext.broadcast(index.term_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                all_terms = terms(text.as_py())
                counted = {known[t]: n for t, n in Counter(all_terms).items() if t in known}
                lengths.append(len(all_terms))
                found.append(list(counted))
                times.append(list(counted.values()))
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "found", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(count, "doc_id long, n_terms long, found array<int>, times array<int>")


def _best_of_each_task(counts: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """The ``k`` best documents of every item among those of each task."""
    shared = counts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        least = np.ones(len(index.ids), dtype=np.int64)  # the score that a document needs
        rows = max(1, CELLS // max(1, len(index.items)))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                found = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                times = part.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                scores = index.scores(part.column(1).to_numpy(zero_copy_only=False), sizes, found, times)
                docs, items = np.nonzero(scores >= least)
                for doc, item, score in zip(ids[docs].tolist(), items.tolist(), scores[docs, items].tolist(), strict=True):
                    heap = heaps[item]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -doc))
                    else:
                        heapq.heappushpop(heap, (score, -doc))
                    if len(heap) == k:
                        least[item] = heap[0][0]
        best = [(item, -doc, score) for item, heap in zip(index.ids, heaps, strict=True) for score, doc in heap]
        if best:
            items, docs, scores = zip(*best, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())], names=["item_id", "doc_id", "score"])

    return counts.mapInArrow(search, "item_id string, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, index_entries: int = INDEX_ENTRIES) -> DataFrame:
    """The ``k`` documents that match each item's text best.

    Returns ``item_id, rank, doc_id, score``. A document scores for every term that it shares with
    the item: more for a rare term, more for repeats (with falling gain), less the longer the
    document is against the average. Equal scores go to the smaller ``doc_id``; documents without a
    common term are never returned, so an item can have fewer than ``k`` rows or none.

    Null and empty texts have no terms. Rows without an id, of either table, are left out. Items that
    repeat an id count as one with all their terms; repeated documents are ranked each. Empty tables
    give an empty result, and other columns are not read. Each document's counts are written once;
    items beyond ``index_entries`` terms take further passes over the documents.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType
    best = spark.createDataFrame([], "item_id string, doc_id long, score long")
    for index in _indexes(items, index_entries):
        counts = land(_term_counts(docs, index), "term-counts")
        with_terms, all_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        having = counts.select(F.explode("found").alias("term")).groupBy("term").count().collect()
        index.weigh(with_terms, all_terms or 0, {r["term"]: r["count"] for r in having})
        best = best.unionAll(_best_of_each_task(counts, index, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")
