"""Helpers that the document operators share: input columns, landed tables, ASCII case."""

from __future__ import annotations

import ctypes
import gc
import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.plans.workspace import landed

#: Columns of a table of documents, in order.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Spark's setting that removes shuffle files when a query ends, not when the driver next collects garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def land(df: DataFrame, job: str, keys: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back, in buckets of ``keys`` if given.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before to run again.
    """
    spark = df.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    # What the write shuffled is of no use once the table stands.
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return landed(df, job, keys)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def freeing(task: Task) -> Task:
    """The task, after which the worker gives the memory that it used back to the system.

    Python workers outlive their tasks. What one task freed would stay with its worker, and add up
    over the stages of a job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        with suppress(OSError, AttributeError):  # only the GNU library has this
            ctypes.CDLL("libc.so.6").malloc_trim(0)

    return run


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text, 0 for null, to tell rows apart that repeat a document id."""
    return F.coalesce(F.xxhash64(text), F.lit(0))


class IdFilter:
    """A bitmap of fixed size that tells most ids outside a set from those in it.

    It never misses an id of the set, whatever the size of either. Its few megabytes can be
    sent to every task, so rows can be dropped before a shuffle that a join would cost.
    """

    SEGMENTS, SEGMENT_BITS = 256, 1 << 18

    def __init__(self, ids: DataFrame):
        """``ids`` has one column, ``doc_id``."""
        bits = self.SEGMENT_BITS

        def segment(part: pd.DataFrame) -> pd.DataFrame:
            marked = np.zeros(bits, dtype=bool)
            marked[part["bit"].to_numpy()] = True
            return pd.DataFrame({"segment": part["segment"].iloc[:1], "bits": [np.packbits(marked).tobytes()]})

        place = F.pmod(F.xxhash64("doc_id"), F.lit(self.SEGMENTS * bits))
        places = ids.select(place.alias("place")).distinct().select((F.col("place") % bits).alias("bit"), F.floor(F.col("place") / bits).alias("segment"))
        found = {r["segment"]: r["bits"] for r in places.groupBy("segment").applyInPandas(segment, "segment long, bits binary").collect()}
        empty = bytes(bits // 8)
        self.shared = ids.sparkSession.sparkContext.broadcast([found.get(i, empty) for i in range(self.SEGMENTS)])

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` whose ``doc_id`` may be in the set."""
        bits, shared = self.SEGMENT_BITS, self.shared

        @F.pandas_udf("boolean")
        def marked(place: pd.Series) -> pd.Series:
            table = np.frombuffer(b"".join(shared.value), dtype=np.uint8)
            at = place.to_numpy()
            return pd.Series((table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

        return df.where(marked(F.pmod(F.xxhash64("doc_id"), F.lit(self.SEGMENTS * bits))))
