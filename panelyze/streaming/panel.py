"""Streams that keep the current panel and its growth rates up to date as rows land.

Both run a ``foreachBatch`` sink over landed panel files and are safe to stop
and restart at any point:

* The upsert stream merges each micro-batch into a :class:`KeyedPanelTable`.
  Its merge is an idempotent maximum, so a batch replayed after a crash
  changes nothing.
* The growth stream appends each batch's rows to a landed table, recomputes
  growth for the series the batch touched (late rows may land between or
  before rows already seen, which changes their neighbours' growth), and
  appends those series' new growth rows as their newest version. Every write of
  a batch carries a random write id and becomes visible only once a commit row
  for it exists; a replayed batch commits a second, identical write, and
  readers take one committed write per batch. No file is rewritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelyze.operators.common import usable_rows
from panelyze.operators.growth import period_growth
from panelyze.schema import GROWTH_COLUMNS, LABEL_COLUMNS, LANDED_SCHEMA, SERIES_KEYS
from panelyze.sinks.keyed_table import KeyedPanelTable

_B, _W = "_batch", "_write"

#: Parts that landed rows are split into by a hash of their series; a batch reads only those that it touches.
PARTS = 16


def _part() -> Column:
    return F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(PARTS)).cast("int").alias("_part")


def _landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def _start(frame: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_panel_upsert(
    spark: SparkSession,
    landing_dir: str,
    table: KeyedPanelTable,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert every landed micro-batch into ``table``; read the result with ``table.read()``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    return _start(_landing_stream(spark, landing_dir, files_per_trigger), handle, checkpoint_dir, available_now)


class GrowthStore:
    """Landed rows and versioned growth rows of the growth stream, under ``root``."""

    _ROW_SCHEMA = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
        + [T.StructField("time_period", T.LongType(), True), T.StructField("obs_value", T.DoubleType(), True)]
    )

    _PARTED_SCHEMA = T.StructType([*_ROW_SCHEMA.fields, T.StructField("_part", T.IntegerType(), True)])
    _KEY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SERIES_KEYS])
    _GROWTH_SCHEMA = T.StructType(
        _ROW_SCHEMA.fields
        + [T.StructField("prev_value", T.DoubleType(), True), T.StructField("growth_rate_pct", T.DoubleType(), True)]
    )
    _COMMIT_SCHEMA = T.StructType([T.StructField("rows", T.LongType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Appending nothing creates the folders if needed and changes no data.
        for name, schema in (
            ("landed", self._PARTED_SCHEMA),
            ("growth", self._GROWTH_SCHEMA),
            ("touched", self._KEY_SCHEMA),
            ("commits", self._COMMIT_SCHEMA),
        ):
            self._append(spark.createDataFrame([], self._tagged(schema)), name)

    @staticmethod
    def _tagged(schema: T.StructType) -> T.StructType:
        return T.StructType(schema.fields + [T.StructField(_B, T.LongType()), T.StructField(_W, T.StringType())])

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(self._tagged(schema)).parquet(self._path(name))

    def _chosen_writes(self) -> DataFrame:
        commits = self._read("commits", self._COMMIT_SCHEMA)
        return commits.groupBy(_B).agg(F.min(_W).alias(_W))

    def _committed(self, name: str, schema: T.StructType) -> DataFrame:
        return self._read(name, schema).join(self._chosen_writes(), [_B, _W], "left_semi")

    def _append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").partitionBy(*(["_part"] if name == "landed" else []), _B, _W).parquet(self._path(name))

    def series_rows(self, touched: DataFrame) -> DataFrame:
        """Landed rows, read only from the parts in which a series of ``touched`` can lie."""
        parts = [r[0] for r in touched.select(_part()).distinct().collect()]  # ``PARTS`` at most
        return self._read("landed", self._PARTED_SCHEMA).where(F.col("_part").isin(parts)).drop("_part")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and refresh the growth of the series it touches."""
        write = uuid.uuid4().hex
        rows = usable_rows(batch).select(*LABEL_COLUMNS, "time_period", "obs_value")
        tag = [F.lit(batch_id).cast("long").alias(_B), F.lit(write).alias(_W)]
        self._append(rows.select("*", _part(), *tag).repartition("_part"), "landed")
        this = (F.col(_B) == batch_id) & (F.col(_W) == write)
        touched = self._read("landed", self._PARTED_SCHEMA).where(this).select(*SERIES_KEYS).distinct()
        landed = self.series_rows(touched)
        others = landed.where(F.col(_B) != batch_id).join(self._chosen_writes(), [_B, _W], "left_semi")
        series_rows = others.unionByName(landed.where(this)).join(touched, SERIES_KEYS, "left_semi").drop(_B, _W)
        self._append(period_growth(series_rows).select("*", *tag), "growth")
        self._append(touched.select("*", *tag), "touched")
        commit = self.spark.range(1).select(F.lit(0).cast("long").alias("rows"), *tag)
        self._append(commit, "commits")

    def read(self) -> DataFrame:
        """Current growth rows: for each series, the rows of its newest committed version."""
        touched = self._committed("touched", self._KEY_SCHEMA)
        newest = touched.groupBy(*SERIES_KEYS).agg(F.max(_B).alias(_B))
        growth = self._committed("growth", self._GROWTH_SCHEMA)
        return growth.join(newest, [*SERIES_KEYS, _B], "left_semi").select(*GROWTH_COLUMNS)


def start_growth_stream(
    spark: SparkSession,
    landing_dir: str,
    store: GrowthStore,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain growth rates in ``store`` as landed files arrive; read them with ``store.read()``."""
    return _start(_landing_stream(spark, landing_dir, files_per_trigger), store.apply, checkpoint_dir, available_now)
