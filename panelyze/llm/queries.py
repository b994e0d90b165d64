"""Ready-to-run jobs over a folder of tables: each applies one operator to a whole table.

Texts, ids and spans are given as digests here, which keeps the results small and easy to
compare; the operators themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm import (
    bpe,
    decontaminate,
    katz,
    labelled,
    lexical_search,
    line_dedup,
    near_dedup,
    personal_data,
    quality,
    sharding,
    span_dedup,
    toxicity,
    vector_search,
    whitening,
)
from panelyze.llm.tables import read


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many an earlier document has, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_level_bpe(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of what they decode to."""
    docs = read(spark, base_dir, "documents")
    return bpe.encode(docs, ranks_path or _ranks(), offsets=False, decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items occur."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read(spark, base_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its shard of 24 and its slot there; shards are nearly equal in bytes."""
    placed = sharding.assign_shards(read(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(read(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its sentences, those in passages seen before, and a digest of the rest."""
    kept = span_dedup.drop_repeated_passages(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_sentences", "n_removed", "removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector."""
    vectors = read(spark, base_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def _training(spark: SparkSession, base_dir: str, parts: int, held: int) -> tuple[DataFrame, DataFrame]:
    """All documents, and the labels outside the held-out fold."""
    labels = read(spark, base_dir, "labels")
    return read(spark, base_dir, "documents"), labels.where(labelled.remainder(F.col("doc_id"), parts) != held)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its toxicity, learned from two of three folds of the labels, and the nearest examples."""
    docs, training = _training(spark, base_dir, 3, 1)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.learn(docs, training))
    return scored.select(
        "doc_id",
        (labelled.remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        F.slice("toxicity_evidence", 1, 3).alias("evidence"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its quality, learned from three of four folds of the labels."""
    docs, training = _training(spark, base_dir, 4, 2)
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.learn(docs, training))
    return scored.select(
        "doc_id",
        (labelled.remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its probability under a backoff model of six of seven folds, and under single words."""
    held_out = labelled.remainder(F.col("doc_id"), 7) == 2
    scored = katz.score_texts(read(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    return lexical_search.rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the eight main directions of all vectors, one row a direction."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its mail and network addresses, card and phone numbers, and the places of all personal data."""
    found = personal_data.find_personal_data(read(spark, base_dir, "documents").select("doc_id", "text"))
    base = personal_data.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
