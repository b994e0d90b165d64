"""Score texts for toxicity by their nearest labelled examples.

Terms are words and word beginnings. The vocabulary holds those that tell toxic examples from others
(by a likelihood ratio test), and the most common words, so that ordinary texts have neighbours too. Examples
and texts are TF-IDF vectors over it, with document frequencies from all documents. The examples form an
inverted index in blocks: every term has its postings and its largest weight in each block, so blocks that
cannot hold a near enough example are skipped and the nearest are exact. Their votes, weighted by similarity, are calibrated on
the examples themselves, each scored without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.labelled import Calibration, labelled_texts
from panelyze.llm.tables import freeing, land

#: Letters only, so that marks around a word don't hide it.
WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word beginning.
STEM = 5
#: Labelled texts that are learned from, telling terms of the vocabulary at most, and common words in it.
EXAMPLES, TERMS, COMMON = 20_000, 2_000, 20
#: A term that more than one in so many examples have is kept as a full row instead of postings.
FREQUENT = 16
#: Examples in a block of the index, and nearest examples that vote.
BLOCK, NEAREST = 64, 15
#: Blocks that are searched first.
FIRST_BLOCKS = 4
#: Texts whose evidence a task holds at once.
SLICE = 500
#: Searches that a task remembers; beyond that it forgets them all and starts again.
REMEMBERED = 2_000


def terms(text: str | None) -> dict[str, int]:
    """How often each term occurs in a text, in lower case.

    Terms are words, word beginnings (``begin*``, counted over distinct words) and beginnings
    that two or more distinct words share (``begin**``).
    """
    words = Counter(WORD.findall(text.lower())) if text else Counter()
    stems = Counter([w[:STEM] for w in words if len(w) > STEM])
    return dict(words) | {s + "*": n for s, n in stems.items()} | {s + "**": n for s, n in stems.items() if n > 1}


class Vocabulary:
    """Counts the terms of a text that are in a given set, without building the others."""

    def __init__(self, chosen: Iterable[str]):
        self.chosen = frozenset(chosen)
        self.stems = frozenset(t.rstrip("*") for t in self.chosen if t.endswith("*"))

    def counts(self, text: str | None) -> dict[str, int]:
        """:func:`terms` of the text, as far as they are in the vocabulary."""
        words = Counter(WORD.findall(text.lower())) if text else Counter()
        found = {w: words[w] for w in self.chosen & words.keys()}
        for s, n in Counter([s for w in words if (s := w[:STEM]) in self.stems and len(w) > STEM]).items():
            found |= {t: n for t in ((s + "*", s + "**") if n > 1 else (s + "*",)) if t in self.chosen}
        return found


class ExampleIndex:
    """Labelled TF-IDF vectors in blocks, with the largest weight of each term in each block."""

    def __init__(self, vocabulary: list[tuple[str, int]], texts: int, examples: list[tuple[int, int, dict[str, int]]]):
        self.at = {term: i for i, (term, _) in enumerate(vocabulary)}
        self.counts = Vocabulary(self.at).counts
        self.idf = np.log((1 + texts) / (1 + np.array([n for _, n in vocabulary], dtype=np.float64))) + 1
        vectors = [(doc, label, *self.vector(counts)) for doc, label, counts in examples]
        # Examples with the same strongest term stand together, which keeps the blocks' limits tight.
        some = sorted((v for v in vectors if len(v[2])), key=lambda v: (int(v[2][v[3].argmax()]), v[0]))
        none = [label for _, label, at, _ in vectors if not len(at)]
        self.docs = np.array([v[0] for v in some], dtype=np.int64)
        self.labels = np.array([v[1] for v in some], dtype=np.float64)
        self.prior = (sum(none) + 0.5) / (len(none) + 1)
        blocks = -(-len(some) // BLOCK)
        self.most = np.zeros((len(vocabulary), blocks))
        for i, (_, _, at, weights) in enumerate(some):
            self.most[at, i // BLOCK] = np.maximum(self.most[at, i // BLOCK], weights)
        # Per term, the examples that have it and its weight in them.
        term = np.concatenate([np.empty(0, dtype=np.int64), *(v[2] for v in some)])
        order = np.argsort(term, kind="stable")
        example = np.repeat(np.arange(len(some)), [len(v[2]) for v in some])[order]
        weight = np.concatenate([np.empty(0), *(v[3] for v in some)])[order]
        ends = np.cumsum(np.bincount(term, minlength=len(vocabulary)))[:-1]
        self.postings = list(zip(np.split(example, ends), np.split(weight, ends), strict=True))
        frequent = [t for t, (there, _) in enumerate(self.postings) if len(there) * FREQUENT > len(some)]
        self.row = np.full(len(vocabulary), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), blocks, BLOCK))
        for row, t in enumerate(frequent):
            there, weights = self.postings[t]
            self.rows[row].reshape(-1)[there] = weights
            self.postings[t] = there[:0], weights[:0]
        self.searched: dict[bytes, list[tuple[float, int]]] = {}
        self.calibration = Calibration(np.empty(0), np.empty(0))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the vocabulary and unit TF-IDF weights."""
        at = np.array(sorted(self.at[t] for t in counts), dtype=np.int64)
        by_at = {self.at[t]: n for t, n in counts.items()}
        weights = (1 + np.log(np.array([by_at[i] for i in at.tolist()], dtype=np.float64))) * self.idf[at]
        return at, weights / max(float(np.linalg.norm(weights)), 1e-12)

    def nearest(self, at: np.ndarray, weights: np.ndarray, without: int | None = None) -> list[tuple[float, int]]:
        """The most similar examples as ``(similarity, position)``, highest first; equal vectors are searched once."""
        key = at.tobytes() + weights.tobytes()
        if key not in self.searched:
            if len(self.searched) >= REMEMBERED:
                self.searched.clear()
            self.searched[key] = self._search(at, weights, NEAREST + 1)  # one more, as one may be left out
        return [x for x in self.searched[key] if without is None or self.docs[x[1]] != without][:NEAREST]

    def _search(self, at: np.ndarray, weights: np.ndarray, count: int) -> list[tuple[float, int]]:
        if not len(self.docs):
            return []
        bounds = weights @ self.most[at]
        order = np.argsort(-bounds, kind="stable")
        often = self.row[at] >= 0
        frequent = np.zeros(len(self.rows))
        frequent[self.row[at[often]]] = weights[often]
        postings = [self.postings[t] for t in at[~often].tolist()] or [(np.empty(0, dtype=np.int64), np.empty(0))]
        ids = np.concatenate([there for there, _ in postings])
        products = np.concatenate([w * there for w, (_, there) in zip(weights[~often].tolist() or [0.0], postings, strict=True)])
        best: list[tuple[float, int]] = []
        # The most promising blocks set a limit, and the others above it are searched together.
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = best[-1][0] + 1e-12 if len(best) == count else 0.0
            # Of equally near examples those found first count, so blocks that can only tie are skipped.
            blocks = blocks[bounds[blocks] > least]
            if not len(blocks):
                break
            left_out = np.ones(len(bounds), dtype=bool)
            left_out[blocks] = False
            # Whole rows are added up faster than many parts of them.
            part = slice(None) if len(blocks) * 4 > len(bounds) else blocks
            scores = np.bincount(ids, products, len(bounds) * BLOCK).astype(np.float64, copy=False)
            by_block = scores.reshape(-1, BLOCK)
            by_block[part] += np.tensordot(frequent, self.rows[:, part], 1)
            by_block[left_out] = 0.0
            near = np.flatnonzero(scores > least)
            if len(near) > count:  # the rest can't be among the best
                near = near[scores[near] >= np.partition(scores[near], -count)[-count]]
            near = near[np.argsort(-scores[near], kind="stable")[:count]]
            found = zip(scores[near].tolist(), near.tolist(), strict=True)
            best = sorted([*best, *found], key=lambda x: (-x[0], x[1]))[:count]
        return best

    def vote(self, at: np.ndarray, weights: np.ndarray, without: int | None = None) -> tuple[float, list[tuple[float, int]]]:
        """The share of toxic votes; texts without known terms, and missing votes, count as such examples do."""
        best = self.nearest(at, weights, without) if len(at) else []
        total, toxic = 0.1, 0.1 * self.prior
        for similarity, i in best:
            total += similarity**2
            toxic += similarity**2 * self.labels[i]
        return float(toxic / total), best


def _document_frequencies(docs: DataFrame, chosen: list[str]) -> tuple[int, list[tuple[str, int]]]:
    """The number of documents, and how many of them have each of the chosen terms."""
    wanted = Vocabulary(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            found[""] += len(batch)
            for text in batch.column(0):
                found.update(wanted.counts(text.as_py()).keys())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    counted = docs.select("text").mapInArrow(freeing(count), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {r["term"]: r["n"] for r in counted.collect()}
    return n.get("", 0), [(t, n.get(t, 0)) for t in chosen]


def learn(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", most_examples: int = EXAMPLES) -> ExampleIndex:
    """An index of at most ``most_examples`` labelled documents; null and empty texts count as texts without words."""
    sample = labelled_texts(docs, labels, label, most_examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_texts, marked = Counter(), Counter()
        for batch in batches:
            for text, y in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                found = terms(text.as_py()).keys()
                all_texts.update(found)
                if y:
                    marked.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(all_texts.keys(), pa.string()), pa.array(all_texts.values(), pa.int64()), pa.array([marked[t] for t in all_texts], pa.int64())],
            names=["term", "n", "ones"],
        )

    texts, ones = sample.groupBy("text").agg(F.max("label").alias("label")).agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    # Copies of a text say no more about its words than one.
    distinct = sample.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).select("doc_id", "text", "label")
    counted = distinct.mapInArrow(freeing(count), "term string, n long, ones long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    counted = land(counted, "term_counts")

    def part(seen, total_seen, total_label):
        return F.when(seen > 0, seen * F.log(seen * float(max(texts, 1)) / (total_seen * float(max(total_label, 1))))).otherwise(0.0)

    n, one = F.col("n"), F.col("ones")
    ratio = 2 * (
        part(one, n, ones)
        + part(n - one, n, texts - ones)
        + part(ones - one, texts - n, ones)
        + part(texts - ones - n + one, texts - n, texts - ones)
    )
    # 25: a term passes by chance about once in a million.
    telling = counted.where(n >= 5).withColumn("ratio", ratio).where("ratio >= 25").orderBy(F.desc("ratio"), "term").limit(TERMS)
    common = counted.where(~F.endswith("term", F.lit("*"))).orderBy(F.desc("n"), "term").limit(COMMON)
    chosen = list(dict.fromkeys(r["term"] for r in telling.select("term").collect() + common.select("term").collect()))
    n_docs, vocabulary = _document_frequencies(docs, chosen)
    reader = ExampleIndex(vocabulary, n_docs, [])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [list(reader.counts(t.as_py()).items()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(counts, pa.map_(pa.string(), pa.int64()))], names=["doc_id", "label", "counts"]
            )

    rows = sample.mapInArrow(freeing(vectors), "doc_id long, label int, counts map<string,long>").collect()
    index = ExampleIndex(vocabulary, n_docs, [(r["doc_id"], r["label"], r["counts"]) for r in sorted(rows, key=lambda r: r["doc_id"])])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
            raw = [found.vote(*found.vector(found.counts(text.as_py())), without=doc_id)[0] for doc_id, text in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(raw, pa.float64()), batch.column(2)], names=["raw", "label"])

    voted = sample.mapInArrow(freeing(votes), "raw double, label int").collect()
    index.calibration = Calibration(np.array([r["raw"] for r in voted]), np.array([r["label"] for r in voted], dtype=np.float64))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, and ``toxicity_evidence``: the nearest examples.

    Evidence lists id, similarity and label. Only ``text`` is read; other columns are kept, and
    columns named as the new ones are replaced. Null and empty texts, and texts without any
    known term, get the share of toxic examples among such texts, without evidence. Repeated
    rows are scored alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<struct<doc_id:long,similarity:double,label:int>>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = shared.value
        for part in (batch.slice(at, SLICE) for batch in texts for at in range(0, len(batch), SLICE)):
            votes = [found.vote(*found.vector(found.counts(t))) for t in part.to_pylist()]
            near = np.array([i for _, best in votes for _, i in best], dtype=np.int64)
            similarity = pa.array([s for _, best in votes for s, _ in best], pa.float64())
            examples = [pa.array(found.docs[near]), similarity, pa.array(found.labels[near].astype(np.int32))]
            ends = np.cumsum([0, *(len(best) for _, best in votes)])
            evidence = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(examples, ["doc_id", "similarity", "label"]))
            scores = pa.array(found.calibration(np.array([v for v, _ in votes], dtype=np.float64)), pa.float64())
            yield pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    names = [c for c in docs.columns if c not in ("toxicity", "toxicity_evidence")]
    scored = docs.select(F.struct(*names).alias("doc"), score("text").alias("scored"))
    return scored.select("doc.*", F.col("scored.score").alias("toxicity"), F.col("scored.evidence").alias("toxicity_evidence"))
