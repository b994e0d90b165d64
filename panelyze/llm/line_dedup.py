"""Remove lines that an earlier document already has.

The lines seen so far are kept as sorted runs of hashes. Each batch of documents is
anti-joined with the runs, and the lines that are new form a run of their own. When a
level holds enough runs they are merged into one run of the next level, so a batch
meets few runs however many came before. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.tables import ascii_lower, land, text_key

#: White space that is stripped from both ends of a line.
SPACES = " \t\n\x0b\x0c\r"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """Levelled sorted runs of line hashes with the first document that holds each line.

    Batches must come in the order of their document ids, so that the first run with a
    line holds the smallest id.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(h1, h2, doc_id)`` rows."""
        fresh = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("owner")).where(F.col("owner").isNotNull())
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), _HASH, "left_anti")
        self._store(fresh, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(land(rows.sortWithinPartitions(*_HASH), "line-runs"))
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self.levels[level], []
            union = merged[0]
            for run in merged[1:]:
                union = union.unionAll(run)
            self._store(union.repartition(*_HASH), level + 1)

    def owners(self) -> DataFrame:
        """``(h1, h2, owner)``: every line seen and the smallest document id that has it."""
        first, *rest = self.runs()
        for run in rest:
            first = first.unionAll(run)
        return first


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line of at least ``min_chars`` characters that a document with a smaller id has.

    Lines are compared by :func:`line_key`. Returns one row per row of ``docs``:
    ``doc_id, text_key, n_lines, n_dropped, kept_text``. ``text_key`` tells rows apart that
    repeat a document id with another text.

    A null or empty text is one empty line. Repeats of a line within its first document
    stay. Rows that repeat a document id count as that one document. Rows without an id
    lose nothing and take nothing from others. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.split(text, "\n", -1).alias("lines"))
    key = line_key(F.col("line"))
    bounds = whole.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000).alias("b"))
    cuts = sorted({x for x in (bounds.first()["b"] or [])}) if batches > 1 else []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + F.when(F.col("doc_id") > F.lit(cut), 1).otherwise(0)
    lines = land(
        whole.select("doc_id", "text_key", F.posexplode("lines").alias("at", "line"))
        .select("doc_id", "text_key", "at", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .withColumn("batch", batch),
        "lines",
    )
    runs = LineRuns(docs.sparkSession)
    for i in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == i))
    dropped = (
        lines.join(runs.owners(), _HASH)
        .where(F.col("doc_id") > F.col("owner"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("at").alias("dropped"))
    )
    n = F.size("lines")
    dropped_at = F.coalesce(F.col("dropped"), F.array().cast("array<int>"))
    kept_at = F.array_except(F.sequence(F.lit(0), n - 1), dropped_at)
    return whole.join(dropped, ["doc_id", "text_key"], "left").select(
        "doc_id",
        "text_key",
        n.cast("long").alias("n_lines"),
        F.size(dropped_at).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept_at, lambda i: F.get(F.col("lines"), i)), "\n").alias("kept_text"),
    )
