"""Panel files that each hold one JSON array of records.

Spark cuts the files after every closing brace, so one large file is read by many tasks. A
brace can also stand inside a text, or close an object inside a record, and a task that starts
in the middle of a file can't tell. So each task first works out, for its range, where quotes
and brackets would stand if the range began inside a text and if it did not. Taken in order,
these summaries give the true start of every range, and the records are then cut out and parsed
in place. Only records that lie across the border of two ranges are put together from both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions.json_text import as_text, parse
from panelyze.schema import RECORD_SCHEMA

_ESCAPED = re.compile(rb"\\.", re.DOTALL)
_QUOTE, _CLOSE = b'"}'
_STEP = np.zeros(256, dtype=np.int64)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1

#: What stands before the first record of a file, before every other one, and after the last. A brace
#: ends every piece of text, at the end of a file too.
_FIRST = re.compile(rb"[ \t\n\r]*\[[ \t\n\r]*(?=\{)")
_NEXT = re.compile(rb"[ \t\n\r]*,[ \t\n\r]*(?=\{)")
_END = re.compile(rb"[ \t\n\r]*\][ \t\n\r]*\}")
_EMPTY = re.compile(rb"[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\}")


class Layout:
    """Quotes and open brackets of a text, for both things that it can begin with.

    ``depth[0]`` counts brackets opened since the start, per byte, if the text begins outside a
    string, and ``depth[1]`` if it begins inside one. ``odd`` tells where strings have changed sides.
    """

    def __init__(self, text: bytes):
        self.data = np.frombuffer(_ESCAPED.sub(b"  ", text), dtype=np.uint8)
        self.odd = np.cumsum(self.data == _QUOTE) % 2 == 1
        step = _STEP[self.data]
        self.depth = np.cumsum(np.where(self.odd, 0, step)), np.cumsum(np.where(self.odd, step, 0))

    def record_ends(self, inside: int, depth: int) -> list[int]:
        """Where records end, if the text begins with ``depth`` open brackets."""
        closed = (self.data == _CLOSE) & (self.odd == bool(inside)) & (self.depth[inside] + depth == 1)
        return (np.flatnonzero(closed) + 1).tolist()


@dataclass
class Summary:
    """What a range of a file does to quotes and brackets, for both starts."""

    odd: int = 0
    change: tuple[int, int] = (0, 0)
    lowest: tuple[int, int] = (0, 0)

    def then(self, layout: Layout) -> Summary:
        sides = (self.odd, 1 - self.odd)
        lowest = tuple(min(self.lowest[i], self.change[i] + int(layout.depth[s].min())) for i, s in enumerate(sides))
        change = tuple(self.change[i] + int(layout.depth[s][-1]) for i, s in enumerate(sides))
        return Summary(self.odd ^ int(layout.odd[-1]), change, lowest)


@dataclass
class Start:
    """The state at the start of a range; ``owner`` is the range where a record begun before it started."""

    inside: int = 0
    depth: int = 0
    owner: int | None = None


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """The text of consecutive pieces, with the file and range that they come from."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            rows = zip(*(c.to_pylist() for c in batch.slice(at, 2_000).columns), strict=True)
            for place, pieces in groupby(rows, key=itemgetter(0, 1)):
                yield place, b"".join(p + b"}" for _, _, p in pieces)


_SUMMARY = "file string, start long, size long, odd int, change array<long>, lowest array<long>"


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), texts in groupby(_texts(batches), key=itemgetter(0)):
        found, size = Summary(), 0
        for _, text in texts:
            found, size = found.then(Layout(text)), size + len(text)
        row = {"file": file, "start": start, "size": size, "odd": found.odd, "change": found.change, "lowest": found.lowest}
        types = {"odd": pa.int32(), "change": pa.list_(pa.int64()), "lowest": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], names=list(row))


def _unpacked_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """For each compressed file under ``path``, the size of its text, or one less if the text ends with a bracket.

    The size of the file itself tells nothing of its text. Here the text is cut at closing brackets, and each
    piece counts with its bracket; so a text that doesn't end with one counts one more than it has.
    """
    pieces = spark.read.option("lineSep", "]").text(path).where(F.col("_metadata.file_path").endswith(".gz"))
    sizes = pieces.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.sum(F.octet_length("value") + F.lit(1).cast("long")).alias("size"))
    return {r["file"]: r["size"] - 1 for r in sizes.collect()}


def _starts(ranges: list, size: int) -> dict[int, Start]:
    """The true start of every range of one file, from the summaries in order."""
    found, state = {}, Start()
    for r in ranges:
        found[r["start"]] = state
        begun = state.owner is not None and state.depth + r["lowest"][state.inside] > 1
        depth, inside = state.depth + r["change"][state.inside], state.inside ^ r["odd"]
        state = Start(inside, depth, (state.owner if begun else r["start"]) if inside or depth > 1 else None)
    # Every piece got its brace back, and so did the last one, which must have had none in the file.
    if (state.inside, state.depth) != (0, -1) or sum(r["size"] for r in ranges) == size:
        raise ValueError(f"JSON file is not one array of records: {ranges[0]['file']}")
    return found


def _cut(texts: Iterator[bytes], start: Start, place: int) -> Iterator[tuple[int | None, bool, bytes]]:
    """The records of a range, each with what stands before it, and whether it is the file's first.

    Parts of records that reach across a border come with the range where the record starts.
    """
    inside, depth, owner, first, rest = start.inside, start.depth, start.owner, place == 0, []
    for text in texts:
        layout, at = Layout(text), 0
        for end in layout.record_ends(inside, depth):
            yield owner, first and owner is None, b"".join([*rest, text[at:end]])
            owner, first, rest, at = None, False, [], end
        rest.append(text[at:])
        depth, inside = depth + int(layout.depth[inside][-1]), inside ^ int(layout.odd[-1])
    left = b"".join(rest)
    if inside or depth > 1:
        yield place if owner is None else owner, first, left
    elif left and not (_EMPTY if first else _END).fullmatch(left):
        raise ValueError("JSON file has other text beside its records")


def _values(text: bytes, first: bool, names: list[str]) -> list[str | None]:
    """The fields of one record as text."""
    before = (_FIRST if first else _NEXT).match(text)
    if not before:
        raise ValueError("JSON file has other values beside its records")
    record = parse(text[before.end() :].decode("utf-8"))
    return [as_text(record.get(n)) for n in names]


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names=names)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Rows of every JSON-array file under ``path`` (a file, folder or glob), one for each record.

    Values keep their text: a number read into a text column stays as it is written. Absent keys and
    nulls give NULL, other keys are left out, and records are neither normalised nor filtered. An
    empty array has no rows. Files whose names end in ``.gz`` are unpacked, each by one task.

    The files are looked through once when this is called, and compressed ones twice. A path that
    does not exist, and a file that is anything but one array of objects (empty, cut short, with
    another root or with text after the array), fail the read; so does a value that its column cannot hold.
    """
    text = spark.read.option("lineSep", "}").text(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    pieces = text.select(*place, F.col("value").cast("binary").alias("value"))
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path", "_metadata.file_size").collect()
    sizes = {r["file_path"]: r["file_size"] for r in files}
    if len(text.inputFiles()) > len(sizes):  # empty files are listed, but never read
        raise ValueError(f"JSON file is not one array of records: an empty file under {path}")
    if any(f.endswith(".gz") for f in sizes):
        sizes |= _unpacked_sizes(spark, path)

    # One small row for each range, of which there are as many as tasks that Spark plans for the files.
    ranges = sorted(pieces.mapInArrow(_summarised, _SUMMARY).collect(), key=itemgetter("file", "start"))
    starts = {f: _starts(list(rows), sizes[f]) for f, rows in groupby(ranges, key=itemgetter("file"))}
    if empty := sorted(sizes.keys() - starts.keys()):
        raise ValueError(f"JSON file is not one array of records: {empty[0]}")
    shared = spark.sparkContext.broadcast(starts)
    names = schema.names

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (file, start), texts in groupby(_texts(batches), key=itemgetter(0)):
            at = shared.value[file][start]
            whole = _cut((t for _, t in texts), at, start)
            for owner, first, record in whole:
                if owner is None:
                    rows.append(_values(record, first, names))
                if len(rows) == 5_000:
                    yield _batch(rows, names)
                    rows = []
        if rows:
            yield _batch(rows, names)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), texts in groupby(_texts(batches), key=itemgetter(0)):
            for owner, first, part in _cut((t for _, t in texts), shared.value[file][start], start):
                if owner is not None:
                    yield pa.RecordBatch.from_pylist([{"file": file, "owner": owner, "start": start, "first": first, "part": part}])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_values(b"".join(p["part"] for p in r), r[0]["first"], names) for r in batch.column(0).to_pylist()]
            if rows:
                yield _batch(rows, names)

    as_strings = T.StructType([T.StructField(n, T.StringType()) for n in names])
    found = pieces.mapInArrow(records, as_strings)
    if any(s.owner is not None for of_file in starts.values() for s in of_file.values()):
        cut = pieces.mapInArrow(parts, "file string, owner long, start long, first boolean, part binary")
        together = cut.groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("start", "first", "part"))).alias("parts"))
        found = found.unionAll(together.select("parts").mapInArrow(joined, as_strings))
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
