"""A panel table keyed by (area, indicator, period), kept current by upserts.

The table is a folder of Parquet part files. An upsert reduces its batch to the
winning version of each key (see :mod:`panelyze.operators.upsert`) and appends
that; reading takes the winner of each key over everything appended. Because
the winner is a maximum, an upsert is idempotent and order-free: re-applying a
batch, replaying it after a crash, or applying batches out of order leaves the
same current table, and no file is ever rewritten or deleted.

``compact`` writes the current table as a new snapshot folder; reads then start
from the newest snapshot plus the batches that it does not contain, which keeps reads
proportional to the table rather than to its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.operators.upsert import latest_panel_upsert
from panelyze.plans.workspace import run_id
from panelyze.schema import LANDED_SCHEMA

_BATCH = "_batch"
_CONTENTS_SCHEMA = T.StructType([T.StructField("snapshot", T.StringType(), True), T.StructField(_BATCH, T.StringType(), True)])
_STORED_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [T.StructField(_BATCH, T.StringType(), True)])


class KeyedPanelTable:
    """Upsert-only panel table at ``path`` (a folder in shared storage)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Appending nothing creates the folders if needed and changes no data.
        empty = spark.createDataFrame([], _STORED_SCHEMA)
        spark.createDataFrame([], _CONTENTS_SCHEMA).write.mode("append").parquet(self.contents_path)
        for folder in (self.changes_path, self.snapshots_path):
            empty.write.mode("append").partitionBy(_BATCH).parquet(folder)

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    @property
    def contents_path(self) -> str:
        return f"{self.path}/snapshot_contents"

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` (landed layout) into the table.

        The batch is tagged with a time-sortable id so that compaction knows
        which appended batches a snapshot already contains.
        """
        winners = latest_panel_upsert(batch.select(*LANDED_SCHEMA.fieldNames()))
        tagged = winners.withColumn(_BATCH, F.lit(run_id()))
        tagged.write.mode("append").partitionBy(_BATCH).parquet(self.changes_path)

    def _read_folder(self, path: str) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(path)

    def read(self) -> DataFrame:
        """The current panel: one row per key, the winning version."""
        changes = self._read_folder(self.changes_path)
        snapshots = self._read_folder(self.snapshots_path)
        newest = snapshots.agg(F.max(_BATCH)).first()[0]
        if newest is not None:
            changes = changes.join(self._contents(newest), _BATCH, "left_anti")
            changes = changes.unionByName(snapshots.where(F.col(_BATCH) == newest))
        elif len(changes.select(_BATCH).distinct().take(2)) < 2:
            return changes.drop(_BATCH)  # one batch has one version of each key already
        return latest_panel_upsert(changes.drop(_BATCH))

    def _contents(self, snapshot: str) -> DataFrame:
        """Ids of the batches inside ``snapshot``."""
        contents = self.spark.read.schema(_CONTENTS_SCHEMA).parquet(self.contents_path)
        return contents.where(F.col("snapshot") == snapshot).select(_BATCH)

    def compact(self) -> None:
        """Write the current table as a new snapshot (single writer assumed).

        The batches it contains are listed before reading and kept with it. Every
        other batch is read on top of the snapshot, whatever its id, so a slow
        upsert or a machine with a slow clock loses nothing.
        """
        newest = self._read_folder(self.snapshots_path).agg(F.max(_BATCH)).first()[0]
        key = max(run_id(), f"{newest}+" if newest else "")
        batches = self._read_folder(self.changes_path).select(_BATCH).distinct().select(F.lit(key).alias("snapshot"), _BATCH)
        batches.write.mode("append").parquet(self.contents_path)
        current = self.read()
        current.withColumn(_BATCH, F.lit(key)).write.mode("append").partitionBy(_BATCH).parquet(self.snapshots_path)
