"""Where jobs put the tables and files they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), in a fresh sub-folder per run, so runs never collide
and nothing written earlier is touched. Only when that setting is absent (a
local session) is a folder under the SQL warehouse used, and it is then also
registered as the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_FALLBACK = "panelyze-work"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK}"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique id for one run: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the outputs of one run of ``job``."""
    return f"{work_root(spark)}/panelyze/{job}/run-{run_id()}"


def landed(df: DataFrame, job: str, keys: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared work area and read it back.

    A written table cuts the lineage like a checkpoint, is computed once however often it is used, and
    tells its number of rows without being read.

    With ``keys``, rows of equal keys are written to one bucket. Aggregates and joins on these keys (or on
    these and others) then read the buckets side by side, without another shuffle.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    if not keys:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Only a catalogue can tell Spark of buckets. The name is needed until the table is resolved.
    name = f"panelyze_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return rows
