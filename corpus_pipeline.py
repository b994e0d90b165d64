"""Prepare a table of documents for language-model training, stage by stage.

Each stage is a function of (session, documents, folder of tables) and returns a DataFrame
that is written as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``.

Every stage keeps documents whose text is null or empty, except that one left empty by the removal
of lines goes. Rows that repeat are treated alike, other columns are kept as they are, and an empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm import bpe, decontaminate, line_dedup, near_dedup, toxicity
from panelyze.llm.tables import land, read, text_key


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that score below 0.7 for toxicity."""
    index = toxicity.learn(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), index).where("toxicity < 0.7").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs.select("doc_id", "text")).where("n_dropped > 0")
    found = found.select("doc_id", "text_key", "kept_text").distinct().alias("found")
    same = (F.col("docs.doc_id") == F.col("found.doc_id")) & (text_key(F.col("docs.text")) == F.col("found.text_key"))
    joined = docs.alias("docs").join(found, same, "left")
    kept = F.col("found.kept_text")
    columns = {"text": F.coalesce(kept, F.col("docs.text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.char_length(kept).cast("long"), F.col("docs.n_chars"))
    left = joined.where(kept.isNull() | (F.btrim(kept, F.lit(line_dedup.SPACES)) != ""))
    return left.select(*[columns.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by a similarity of 80 percent or more."""
    found = near_dedup.near_duplicates(docs, percent=80)
    repeats = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that are mostly such passages."""
    return decontaminate.remove_contamination(docs, read(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document that is left, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(docs, ranks, offsets=False, decoded=True)
    return encoded.select(
        "doc_id",
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.make_valid_utf8(F.col("decoded").cast("string")).alias("decoded_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, landing the result of each."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
