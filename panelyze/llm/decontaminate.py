"""Find and remove passages of test items in training documents.

The words of all test items form one generalised suffix automaton. Each document's words
stream through it; the automaton knows at every word how long the passage is that ends
there and also occurs in some item. Passages of ``window`` words or more, and whole items
that are shorter, are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.llm.tables import freeing

#: A word: letters and digits, every character outside ASCII included. Texts are lower-cased (A-Z) first.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Words of test items in one automaton; more items are put into several, each with its own pass.
AUTOMATON_WORDS = 2_000_000


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only, as bytes do."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower_ascii(text)) if text else []


@dataclass
class ItemAutomaton:
    """A suffix automaton over the words of many items.

    ``items[s]`` are the items in which the passages of state ``s`` occur, and
    ``whole[s]`` the lengths and ids of short items that are such a passage from end to end.
    """

    window: int
    step: list[dict[str, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set] = field(default_factory=lambda: [set()])
    whole: list[list] = field(default_factory=lambda: [[]])

    def _state(self, length: int, step: dict[str, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        self.whole.append([])
        return len(self.step) - 1

    def _split(self, parent: int, word: str, child: int) -> int:
        """Give the passages that end the parent's, and this word, a state of their own."""
        copy = self._state(self.length[parent] + 1, dict(self.step[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _append(self, last: int, word: str) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            child = self.step[at][word]
            self.link[new] = child if self.length[child] == self.length[at] + 1 else self._split(at, word, child)
        return new

    def add(self, item: object, item_words: list[str]) -> None:
        """Add an item; one without words is left out."""
        last = 0
        for word in item_words:
            last = self._append(last, word)

    def mark(self, item: object, item_words: list[str]) -> None:
        """Note where an item occurs; call it after all items were added."""
        state = 0
        for word in item_words:
            state = self.step[state][word]
            up = state
            while up > 0 and item not in self.items[up]:
                self.items[up].add(item)
                up = self.link[up]
        if 0 < len(item_words) < self.window:
            self.whole[state].append((len(item_words), item))

    def finish(self) -> None:
        """Let every state know the nearest state up its links where a short item ends."""
        self.short_at = [-1] * len(self.step)
        for s in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.short_at[s] = s if self.whole[s] else self.short_at[self.link[s]]
        self.has_short = any(x >= 0 for x in self.short_at)

    def hits(self, text_words: list[str]) -> tuple[list[tuple[int, int]], set]:
        """Disjoint word ranges that occur in items, and the ids of those items."""
        step, link, length, window = self.step, self.link, self.length, self.window
        found, items, state, size = [], set(), 0, 0
        first = step[0]
        short_at, has_short = self.short_at, self.has_short
        for i, word in enumerate(text_words):
            to = step[state].get(word)
            if to is None:
                if word not in first:
                    state = size = 0
                    continue
                while to is None:
                    state = link[state]
                    to = step[state].get(word)
                size = length[state]
            state = to
            size += 1
            if size >= window:
                found.append((i + 1 - size, i + 1))
                up = state
                while length[link[up]] >= window:
                    up = link[up]
                items |= self.items[up]
            if has_short and short_at[state] >= 0:
                up = short_at[state]
                while up >= 0:
                    for n, item in self.whole[up]:
                        if n <= size:
                            found.append((i + 1 - n, i + 1))
                            items.add(item)
                    up = short_at[link[up]]
        return merged(found), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def build_automaton(items: list[tuple[object, list[str]]], window: int) -> ItemAutomaton:
    """The finished automaton of ``(item id, words)``."""
    automaton = ItemAutomaton(window)
    for item, item_words in items:
        automaton.add(item, item_words)
    for item, item_words in items:
        automaton.mark(item, item_words)
    automaton.finish()
    return automaton


def _automata(benchmark: DataFrame, window: int, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of items, each of a bounded number of words (or one longer item)."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item_words = words(row["text"])
        if row["item_id"] is None or not item_words:
            continue
        if size and size + len(item_words) > most_words:
            yield build_automaton(block, window)
            block, size = [], 0
        block.append((row["item_id"], item_words))
        size += len(item_words)
    yield build_automaton(block, window)


_RANGES = T.ArrayType(T.ArrayType(T.IntegerType()))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, automaton_words: int = AUTOMATON_WORDS
) -> DataFrame:
    """Where passages of ``benchmark`` items occur in ``docs``.

    Returns the columns of ``docs`` with four more (which replace any of the same name):
    ``n_words``, ``n_hit`` (words inside an occurrence of ``window`` consecutive item words,
    or of a whole item with fewer), ``item_ids`` (the items that occur) and ``hit_ranges``
    (disjoint ``[first word, end]`` ranges).

    A null or empty text has no words and no hits. Items that are null, empty or without an
    id match nothing; repeated items count once. Repeated documents are each reported.
    Benchmarks of any size work: beyond ``automaton_words`` the documents are read once more
    for every further block of items.
    """
    item_type = T.ArrayType(benchmark.schema["item_id"].dataType)
    out = T.StructType(
        [f for f in docs.schema if f.name not in ("n_words", "n_hit", "item_ids", "hit_ranges")]
        + [T.StructField("n_words", T.LongType()), T.StructField("item_ids", item_type), T.StructField("hit_ranges", _RANGES)]
    )
    result = docs.withColumns({"item_ids": F.array().cast(item_type), "hit_ranges": F.array().cast(_RANGES)})
    for automaton in _automata(benchmark, window, automaton_words):
        result = _scan(result, automaton, out)
    length = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda n, r: n + F.get(r, F.lit(1)) - F.get(r, F.lit(0)))
    return result.withColumn("n_hit", length)


def _scan(docs: DataFrame, automaton: ItemAutomaton, out: T.StructType) -> DataFrame:
    """Add the hits of one automaton to those in ``item_ids`` and ``hit_ranges``."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    docs = docs.drop("n_words", "n_hit")
    names = [f.name for f in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            at = {n: i for i, n in enumerate(batch.schema.names)}
            n_words, item_ids, ranges = [], [], []
            before = zip(
                batch.column(at["text"]), batch.column(at["item_ids"]), batch.column(at["hit_ranges"]), strict=True
            )
            for text, old_items, old_ranges in before:
                text_words = words(text.as_py())
                new, items = found.hits(text_words)
                n_words.append(len(text_words))
                if new and len(old_ranges):
                    new = merged(new + [tuple(r) for r in old_ranges.as_py()])
                ranges.append([list(r) for r in new] or old_ranges.as_py())
                item_ids.append(sorted(items | set(old_items.as_py())) if items else old_items.as_py())
            columns = {
                "n_words": pa.array(n_words, pa.int64()),
                "item_ids": pa.array(item_ids, batch.schema.field(at["item_ids"]).type),
                "hit_ranges": pa.array(ranges, batch.schema.field(at["hit_ranges"]).type),
            }
            yield pa.RecordBatch.from_arrays([columns.get(n, None) if n in columns else batch.column(at[n]) for n in names], names=names)

    return docs.mapInArrow(freeing(run), out)


def without_ranges(text: str, ranges: list) -> str:
    """The text without the characters from the first to the last word of each range of words."""
    spans = [m.span() for m in WORD.finditer(lower_ascii(text))]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at : spans[start][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without passages of test items.

    A document whose words are hits in a share above ``max_coverage`` is dropped whole; from
    the others the hit passages are cut out. Documents without hits are returned unchanged,
    nulls and empty texts included. ``n_chars``, where there is one, is kept in step.
    """

    @F.pandas_udf(T.StringType())
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([without_ranges(t, r) if t is not None and len(r) else t for t, r in zip(texts, ranges, strict=True)], dtype=object)

    # All columns travel as one, so that none can clash with the search's own.
    found = find_contamination(docs.select(F.struct("*").alias("doc"), "text"), benchmark, window=window)
    kept = found.where(F.col("n_hit") <= F.col("n_words") * max_coverage)
    text = F.when(F.col("n_hit") > 0, cut("text", "hit_ranges")).otherwise(F.col("text"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("n_hit") > 0, F.char_length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return kept.select(*[columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
