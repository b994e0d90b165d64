"""The corpus pipeline and the ready-to-run jobs, over a small folder of tables made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from panelyze.llm import bpe, queries

CLEAN = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "sa", "te") for b in ("ra", "to", "ndi", "vi", "lem", "sor")]
HARSH = ["grumbor", "snarvex", "hatrok"]


def prose(draw: random.Random, count: int, harsh: bool = False) -> str:
    words = [draw.choice(CLEAN) for _ in range(count)]
    for _ in range(count // 6 if harsh else 0):
        words[draw.randrange(count)] = draw.choice(HARSH)
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    draw = random.Random(8)
    texts = {i: prose(draw, 60, harsh=i % 4 == 0) for i in range(240)}
    texts[300] = texts[1]  # a copy
    texts[301] = texts[2] + " and one more word"  # a near copy
    texts[302] = prose(draw, 50) + "\n" + "this line stands in two documents"
    texts[303] = prose(draw, 50) + "\n" + "This line stands in two documents "
    texts[304] = prose(draw, 30)
    texts[305] = prose(draw, 60) + " " + texts[304] + " " + prose(draw, 60)
    texts |= {306: None, 307: "", 308: "Über 日本 " + prose(draw, 40) + " me@here.example.org"}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[304]), (2, "never seen anywhere")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [draw.gauss(0, 1 + j) for j in range(9)]) for i in range(200)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.mark.parametrize(("job", "parts", "held"), [(queries.toxicity_scores, 3, 1), (queries.quality_scores, 4, 2)])
def test_classifier_jobs_mark_their_held_out_fold(spark, folder, texts, job, parts, held):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["held_out"] == (fold(r["doc_id"], parts) == held) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in rows)
    if job is queries.toxicity_scores:
        assert {r["doc_id"] for r in rows if r["predicted"]} == set(range(0, 240, 4))


def test_line_job_gives_digests_of_what_is_left(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.repeated_lines(spark, folder).collect()}
    assert (found[303]["n_lines"], found[303]["n_dropped"]) == (2, 1)
    assert found[303]["kept_sha256"] == digest(texts[303].split("\n")[0])
    assert found[300]["kept_sha256"] == digest("") and found[302]["kept_sha256"] == digest(texts[302])


def test_token_job_gives_digests_of_ids_and_text(spark, folder, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in queries.byte_level_bpe(spark, folder).collect():
        text = texts[row["doc_id"]] or ""
        ids = np.array(encoder.encode_ordinary(text), "<u4")
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids), digest(ids.tobytes()), digest(text))


def test_contamination_search_and_group_jobs(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {i for i, r in found.items() if r["contaminated"]} == {304, 305}
    assert (found[305]["n_words"], found[305]["n_hit"], found[305]["items_sha256"]) == (150, 30, digest("1"))
    assert (found[1]["n_items"], found[1]["items_sha256"]) == (0, digest(""))
    best = queries.best_documents(spark, folder).where("rank <= 2").collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in best) == [(1, 1, 304), (1, 2, 305)]
    groups = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {i: r["component_id"] for i, r in groups.items() if not r["kept"]} == {300: 1, 301: 2}


def test_personal_data_job_lists_spans(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    start = texts[308].index("me@")
    assert found[308]["spans"] == f"email:{start}:{start + 19}" and found[308]["base_sha256"] == digest(found[308]["spans"])
    assert [found[306][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [0] * 4 and found[306]["base_sha256"] == digest("")


def test_vector_job_gives_one_row_a_component(spark, folder):
    rows = queries.whitened_vectors(spark, folder).collect()
    assert len(rows) == 200 * 8 and {r["component"] for r in rows} == set(range(1, 9))
    assert {r["n"] for r in rows} == {200} and max(r["identity_error"] for r in rows) < 1e-9
    first = [r["whitened"] for r in rows if r["component"] == 1]
    assert abs(sum(x * x for x in first) / 200 - 1) < 1e-9


def test_pipeline_takes_out_what_each_stage_names(spark, folder, texts):
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not kept.keys() & set(range(0, 240, 4))  # toxic
    assert not kept.keys() & {300, 301, 304}  # copies, and a text that is a benchmark item
    assert set(texts) - set(range(0, 240, 4)) - {300, 301, 304} == set(kept)
    assert kept[303]["decoded_text"] == texts[303].split("\n")[0]
    assert texts[304] not in kept[305]["decoded_text"] and len(kept[305]["decoded_text"].split()) == 120
    assert kept[1]["decoded_text"] == texts[1] and kept[306]["decoded_text"] == ""


def test_stages_keep_columns_that_clash_with_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["kept_text", "text_key", "n_dropped", "toxicity", "_scored", "component_id", "hit_ranges"]
    wide = docs.selectExpr("*", *[f"cast(doc_id as string) as {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, wide, folder)
        assert rows.columns == wide.columns
        assert rows.where(" or ".join(f"not {n} <=> cast(doc_id as string)" for n in names)).count() == 0
        assert stage(spark, wide.where("false"), folder).count() == 0
