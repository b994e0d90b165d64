"""Remove passages of several sentences that were seen before.

The shortest run of consecutive sentences from each sentence that is long enough is hashed,
and so is the shortest one that ends at each sentence: every longer run is made up of these.
Runs are joined over all documents. Sentences inside a run that occurred earlier, in a
document with a smaller id or further up in the same one, are removed.

A run that ends at a sentence begins with the shortest run from its first sentence, so it
is compared only where that one repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.decontaminate import lower_ascii
from panelyze.llm.hashing import WordHashes, mixed
from panelyze.llm.tables import land, text_key

#: A word with the white space after it up to the last line break there, if there is one.
TOKEN = re.compile(r"[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]*\n)?")
#: Words of a sentence; a longer one counts as several sentences of this length.
SENTENCE_WORDS = 12

_ODD = np.uint64(0x9E3779B97F4A7C15)


def sentence_ends(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, and for each sentence the number of words up to its end.

    A sentence ends with a word that ends in a full stop, ``!`` or ``?``, or at a line break.
    """
    tokens = TOKEN.findall(text)
    last = [t[-1] for t in tokens]
    ends, start = [], 0
    for end in [*(i + 1 for i, mark in enumerate(last) if mark in ".!?\n"), len(tokens)]:
        ends += range(start + SENTENCE_WORDS, end, SENTENCE_WORDS)
        if end > start:
            ends.append(end)
        start = end
    words = [t.rstrip(" \t\n\x0b\x0c\r") if mark == "\n" else t for t, mark in zip(tokens, last, strict=True)]
    return words, np.array(ends, dtype=np.int64)


def sentence_characters(text: str, ends: np.ndarray) -> np.ndarray:
    """The character where each sentence begins, and the end of the text."""
    starts = np.array([m.start() for m in TOKEN.finditer(text)] + [len(text)])
    return np.concatenate([[0], starts[ends]])


def sentence_runs(hashes: np.ndarray, ends: np.ndarray, sentences: int, least_words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First sentence, end and hash of the shortest runs with enough sentences and words.

    The first three are the runs from each sentence, and the others those that end at each
    sentence and are not among the first. Both are in order of their first sentence.
    """
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first = np.arange(len(ends))
    last = np.maximum(np.searchsorted(ends, starts + least_words), first + sentences - 1)
    first, last = first[last < len(ends)], last[last < len(ends)]
    end = np.arange(len(ends))
    begin = np.minimum(np.searchsorted(starts, ends - least_words, side="right") - 1, end - sentences + 1)
    begin, end = begin[begin >= 0], end[begin >= 0]
    begin, end = begin[last[begin] < end], end[last[begin] < end]
    # A prefix sum of position-weighted word hashes gives the hash of any run in two steps.
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), _ODD)]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes) * powers[: len(hashes)])])
        inverse = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), np.uint64(pow(int(_ODD), -1, 1 << 64)))]))

        def hashed(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            runs = (sums[ends[last]] - sums[starts[first]]) * inverse[starts[first]]
            return first, last + 1, mixed(runs + (ends[last] - starts[first]).astype(np.uint64))

        return [hashed(first, last), hashed(begin, end)]


def drop_repeated_passages(docs: DataFrame, *, sentences: int = 2, least_words: int = 20) -> DataFrame:
    """Remove the sentences inside any run that occurred before.

    A run has at least ``sentences`` sentences and ``least_words`` words; A-Z compare as a-z and
    white space does not count. Returns one row per row of ``docs``: ``doc_id, n_sentences,
    n_removed, removed`` (disjoint ``[first character, end]`` ranges) and ``kept_text``.

    Null, empty and blank texts have no sentences and stay empty. Texts shorter than a run stay
    whole. Of rows that repeat an id, one counts as first. Rows without an id keep their text and
    take none from others. An empty table gives an empty result; other columns are not read.
    """
    source = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, firsts, ends, values, more, more_ends, more_values = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column(2)):
                words, word_ends = sentence_ends(lower_ascii(text.as_py() or ""))
                if len(word_ends):
                    (first, end, run), (begin, later_end, later_run) = sentence_runs(hashes.of(words), word_ends, sentences, least_words)
                    rows.append(np.full(len(first), row))
                    firsts.append(first)
                    ends.append(end)
                    values.append(run)
                    more.append(np.bincount(begin, minlength=len(first)))
                    more_ends.append(later_end)
                    more_values.append(later_run)
            if not rows:
                continue
            at = pa.array(np.concatenate(rows))
            offsets = pa.array(np.concatenate([[0], *more]).cumsum().astype(np.int32))
            longer = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(more_ends).astype(np.int32)), pa.array(np.concatenate(more_values).view(np.int64))], names=["end", "run"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(np.concatenate(firsts).astype(np.int32)),
                    pa.array(np.concatenate(ends).astype(np.int32)),
                    pa.array(np.concatenate(values).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, longer),
                ],
                names=["doc_id", "text_key", "first", "end", "run", "longer"],
            )

    found = source.where(F.col("doc_id").isNotNull()).mapInArrow(
        runs, f"doc_id {id_type}, text_key long, first int, end int, run long, longer array<struct<end:int,run:long>>"
    )
    place = F.struct("doc_id", "text_key", "first")

    def repeats(found: DataFrame, name: str) -> DataFrame:
        """The runs that occur more than once, and whether each is ``again`` one that occurred before."""
        earliest = found.groupBy("run").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        # As a table of its own, it leaves adaptive execution free to split the join at a passage that very many documents share.
        earliest = land(earliest, name)
        return found.join(earliest, "run").withColumn("again", place != F.col("earliest")).drop("run", "earliest")

    found = land(found, "sentence-runs")  # read twice, as are the two below
    known = land(repeats(found, "repeated-runs"), "repeated-places")
    longer = known.select("doc_id", "text_key", "first", F.explode("longer").alias("longer")).select("doc_id", "text_key", "first", "longer.*")
    longer = repeats(land(longer, "longer-runs"), "repeated-longer-runs")
    repeated = (
        known.drop("longer")
        .unionByName(longer)
        .where("again")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    )
    out = f"doc_id {id_type}, n_sentences long, n_removed long, removed array<array<int>>, kept_text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, seen in zip(batch.column(1), batch.column(2), strict=True):
                text, seen = text.as_py() or "", seen.as_py()
                _, ends = sentence_ends(text)
                gone = np.zeros(len(ends), dtype=bool)
                for run in seen or ():
                    gone[run["first"] : run["end"]] = True
                edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
                ranges = sentence_characters(text, ends)[edges].tolist() if len(edges) else []
                kept, at = [], 0
                for a, b in ranges:
                    kept.append(text[at:a])
                    at = b
                rows.append((len(gone), int(gone.sum()), ranges, "".join([*kept, text[at:]])))
            n, removed, ranges, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(ranges, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.string())],
                names=["doc_id", "n_sentences", "n_removed", "removed", "kept_text"],
            )

    return source.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(cut, out)
