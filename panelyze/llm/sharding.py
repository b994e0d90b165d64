"""Deal documents to shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group, and groups are packed as vectors of (bytes,
tokens, rows): largest first, each to the bin where the dot product of the group's vector
and the bin's residual capacity is highest. Packing runs in tasks over parts of the groups;
the bins of all parts are then packed in turn, until one part is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.llm.tables import land

_SIZES = ["bytes", "tokens", "rows"]
#: Groups packed in one task.
PART_GROUPS = 50_000
#: Bins of a part for each bin wanted in the end, so that the next level has small pieces to balance with.
FINER = 8


def pack(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each row of ``sizes``: largest first, each where size times residual capacity is highest."""
    total = sizes.sum(axis=0)
    scaled = sizes / np.where(total > 0, total, 1)
    residual = np.full((bins, sizes.shape[1]), 1 / bins)
    out = np.empty(len(sizes), dtype=np.int64)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        out[i] = b = int((residual @ scaled[i]).argmax())
        residual[b] -= scaled[i]
    return out


def _packed(units: DataFrame, count: int, bins: int) -> DataFrame:
    """``unit, bin`` for ``count`` units with their sizes."""
    parts = max(1, -(-count // PART_GROUPS))
    own_bins = bins if parts == 1 else bins * FINER

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("unit", kind="stable")
        return part.assign(bin=part["part"] * own_bins + pack(part[_SIZES].to_numpy(np.float64), own_bins))

    schema = "unit long, bytes long, tokens long, rows long, part long, bin long"
    placed = (
        units.select("unit", *_SIZES, F.pmod(F.xxhash64("unit"), F.lit(parts)).alias("part"))
        .groupBy("part")
        .applyInPandas(run, schema)
    )
    if parts == 1:
        return placed.select("unit", "bin")
    placed = land(placed, "packed-groups")
    above = placed.groupBy("bin").agg(*[F.sum(c).alias(c) for c in _SIZES]).withColumnRenamed("bin", "unit")
    top = _packed(above, parts * own_bins, bins)
    return placed.select("unit", F.col("bin").alias("below")).join(top.select(F.col("unit").alias("below"), "bin"), "below").select("unit", "bin")


def assign_shards(docs: DataFrame, *, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards and number the documents of each shard.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row per row of ``docs``. ``size``
    is the UTF-8 length of the text plus ``overhead``; slots count from 0 without gaps.

    Documents with equal texts stay together, unless their group is larger than a whole
    shard: such a group is dealt in pieces of about an eighth of a shard. Null texts are one group, of
    size ``overhead`` each, apart from empty texts only by being null. Repeated rows are rows
    of their own, an empty table gives an empty result, and other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaces = F.char_length(text) - F.char_length(F.translate(text, " \n\t", ""))
    rows = land(
        docs.select(
            "doc_id",
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            (spaces + 1).cast("long").alias("n_tokens"),
            F.xxhash64("text").alias("g1"),
            F.xxhash64(F.lit(1), "text").alias("g2"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    sums = [F.sum("size").alias("bytes"), F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    groups = rows.groupBy("g1", "g2").agg(*sums)
    total = rows.agg(*sums).first()
    # In eighths of a shard; few groups can be larger than a shard in any one size.
    share = [F.col(c) * (shards * 8) / max(1, total[c] or 0) for c in _SIZES]
    large = groups.withColumn("pieces", F.ceil(F.greatest(*share))).where(F.col("pieces") > 8).select("g1", "g2", "pieces")
    piece = F.coalesce(F.pmod(F.xxhash64("row"), F.col("pieces")), F.lit(0))
    rows = rows.join(F.broadcast(large), ["g1", "g2"], "left").withColumn("unit", F.xxhash64("g1", "g2", piece)).drop("pieces", "g1", "g2")
    units = land(rows.groupBy("unit").agg(*sums), "document-groups")
    placed = _packed(units, units.count(), shards)
    # Slots: chunks of a shard are numbered side by side, each from where the one before ends.
    chunks = max(1, (total["rows"] or 0) // (shards * 100_000))
    dealt = rows.join(placed, "unit").select("doc_id", "size", "text_crc32", "row", F.col("bin").cast("int").alias("shard"), F.pmod(F.xxhash64("row"), F.lit(chunks)).alias("chunk"))
    dealt = land(dealt, "dealt-documents")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n")).select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "row"))
    return dealt.withColumn("number", number).join(starts, ["shard", "chunk"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
