"""Group documents that are nearly the same: Jaccard similarity of their word shingles.

Shingles are hashed with one function. The smallest hashes of a document are its bottom-k
sketch, and each run of three consecutive retained values is a key of an inverted list.
Documents in a common list are compared: the sketch of their union estimates the similarity
and discards distant pairs, and the exact similarity of the full sets decides the rest.

Documents with the same set are one class and are compared once. Lists with the same
members are kept once. A long list is cut into blocks, and every two blocks meet in a task
of their own, so no task holds a whole list. Within a task, documents that are already
connected are not compared again: results are groups, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.components import connected_components
from panelyze.llm.decontaminate import lower_ascii
from panelyze.llm.hashing import WORD, WordHashes, run_hashes, shingle_set
from panelyze.llm.tables import IdFilter, freeing, land

#: Retained hashes of a sketch from which list keys are made, at least, and consecutive values in a key.
KEYED, RUN = 32, 3
#: Retained hashes that estimate a similarity.
SKETCH = 64
#: Members of a list that one side of a comparison task holds.
BLOCK = 512

_SIGN = np.uint64(1 << 63)


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def keyed_hashes(percent: int) -> int:
    """How many hashes must make keys for documents this similar to miss a common key at most once in a million."""
    share = max(percent, 1) / 100
    # The chances that the values so far have no common run and end with 0, 1 or 2 common ones.
    ends, union = [1.0] + [0.0] * (RUN - 1), 0
    while sum(ends) > 1e-6:
        ends = [sum(ends) * (1 - share), *(x * share for x in ends[:-1])]
        union += 1
    return max(KEYED, math.ceil(union * (1 + share) / 2))


def _sets(docs: DataFrame, shingle: int, detail: str, keyed: int = KEYED) -> DataFrame:
    """Per row of ``docs``: the size and digest of its set with its list keys, or with the packed set."""
    schema = "doc_id long, n_shingles long, c1 long, c2 long, " + ("keys array<long>" if detail == "keys" else "shingles binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            n, c1, c2, more = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(hashes.of(WORD.findall(lower_ascii(text.as_py() or ""))), shingle)
                n.append(len(s))
                c1.append(int(_signed(np.bitwise_xor.reduce(s, keepdims=True))[0]) if len(s) else 0)
                c2.append(int(_signed(np.add.reduce(s * (s | np.uint64(1)), keepdims=True))[0]) if len(s) else 0)
                low = s[:keyed]
                more.append(_signed(np.unique(run_hashes(low, min(RUN, len(low))))) if detail == "keys" and len(s) else s.tobytes() if detail != "keys" else [])
            more = pa.array(more, pa.list_(pa.int64()) if detail == "keys" else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(c1, pa.int64()), pa.array(c2, pa.int64()), more],
                names=["doc_id", "n_shingles", "c1", "c2", "keys" if detail == "keys" else "shingles"],
            )

    return docs.select("doc_id", "text").mapInArrow(freeing(run), schema)


class _Groups:
    """Union-find over positions."""

    def __init__(self, count: int):
        self.up = np.arange(count)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def roots(self) -> np.ndarray:
        while True:
            up = self.up[self.up]
            if (up == self.up).all():
                return up
            self.up = up


def linked(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what the documents' similarities of ``percent`` or more connect.

    ``side`` is 0 or 1; where both occur, only documents of different sides are compared.
    """
    count = len(ids)
    sketch = np.full((count, SKETCH), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i, s in enumerate(sets):
        sketch[i, : min(SKETCH, len(s))] = s[:SKETCH]
    sizes = np.array([len(s) for s in sets])
    last = np.where(sizes > SKETCH, sketch[:, -1], np.iinfo(np.uint64).max)
    two, groups, links = side.min() != side.max(), _Groups(count), []
    threshold = percent / 100
    for i in range(count - 1):
        others = np.arange(i + 1, count)
        near = (np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-9)
        if two:
            near &= side[others] != side[i]
        others = others[near]
        if len(others):
            others = others[groups.roots()[others] != groups.root(i)]
        if not len(others):
            continue
        own = sketch[i, : min(SKETCH, sizes[i])]
        there = sketch[others]
        at = np.minimum(np.searchsorted(own, there), len(own) - 1)
        common = (own[at] == there).sum(axis=1)
        union = np.searchsorted(own, last[others], side="right") + ((there <= last[i]) & (there < np.iinfo(np.uint64).max)).sum(axis=1) - common
        # Six standard deviations of the estimate below the threshold: a billionth of true links is lost at most.
        least = threshold - 6 * np.sqrt(threshold * (1 - threshold) / np.maximum(union, 1))
        likely = common >= least * union
        for j in others[likely][np.argsort(-common[likely], kind="stable")]:
            if groups.root(i) == groups.root(j):
                continue
            a, b = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                links.append((int(ids[i]), int(ids[j])))
                groups.up[groups.root(j)] = groups.root(i)
    return links


def near_duplicates(docs: DataFrame, *, shingle: int = 5, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``. A document's
    set is its distinct runs of ``shingle`` words (A-Z in lower case), or its whole text if
    shorter; ``component_id`` is the smallest id that can be reached over links.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows that
    repeat an id are one document in every group they belong to. Rows without an id are
    returned with a null group. An empty table gives an empty result; other columns are not read.
    """
    all_docs = land(_sets(docs, shingle, "keys", keyed_hashes(percent)), "shingle-sketches")
    same = ["n_shingles", "c1", "c2"]
    known = all_docs.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = known.select("doc_id", *same, "keys").join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    entries = land(firsts.select("doc_id", "c1", F.explode("keys").alias("key")).distinct(), "sketch-keys")
    # One list of each membership: its size, smallest member and two sums over members tell lists apart.
    member = F.xxhash64("doc_id", "c1").cast("decimal(20,0)")
    lists = (
        entries.groupBy("key")
        .agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least"), F.sum(member).alias("total"))
        .where("size > 1")
        .groupBy("size", "least", "total")
        .agg(F.min("key").alias("key"))
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (
        entries.join(lists.select("key", blocks.alias("blocks")), "key")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .select("doc_id", "c1", "key", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "c1", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    )
    members = land(members, "compared-documents")
    # Texts are read again only for compared documents; the join below drops the filter's few extras.
    compared = IdFilter(members.select("doc_id")).keep(docs.select("doc_id", "text"))
    sets = _sets(compared, shingle, "sets").select("doc_id", "c1", "shingles")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates(["doc_id", "c1"]).sort_values(["doc_id", "c1"])
        values = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
        links = linked(part["doc_id"].to_numpy(), part["side"].to_numpy(), values, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = members.join(sets, ["doc_id", "c1"]).groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")
    groups = connected_components(links)
    found = (
        classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(*same, F.coalesce("component", "first").alias("component_id"))
    )
    return all_docs.drop("keys").join(found, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
