"""Document operators on small made-up tables, against plain-Python versions of what they compute.

The tables hold nulls, empty and long texts, ties, repeated rows and extra columns whose names
clash with those of the results.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelyze.llm import bpe, decontaminate, katz, labelled, line_dedup, near_dedup, quality, sharding, span_dedup, toxicity, vector_search

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "É", "Sa") for b in ("ra", "to", "ß", "n", "vi", "lem")]


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ",", ".\n"]) for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    draw = random.Random(seed)
    return " ".join(f"x{seed}y{i}" if draw.random() < share else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rows = [(i, prose(i, 60 + i)) for i in range(20)]
    rows += [(100 + i, edited(prose(3, 200), i, 0.01)) for i in range(30)]
    rows += [(200 + i, prose(5, 65)) for i in range(12)]
    rows += [(300, None), (301, ""), (302, "  \n\t "), (303, prose(9, 20_000)), (304, "one two"), (305, "one two")]
    rows += [(None, prose(1, 61)), (306, prose(6, 40)), (306, prose(6, 40)), (307, "a\n\n" + "same line here\n" * 3)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns that clash with the results' names."""
    rows = [(i, t, -1, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, token_ids string, component_id string").repartition(5)


def empty(docs):
    return docs.where("false")


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_lines_stay_in_the_first_document_only(docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    owner: dict[str, int] = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                owner[key(line)] = min(i, owner.get(key(line), i))
    want = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or owner[key(x)] >= i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    for batches in (1, 4):
        got = line_dedup.drop_repeated_lines(docs, batches=batches)
        assert Counter(map(tuple, got.drop("text_key").collect())) == want
    assert line_dedup.drop_repeated_lines(empty(docs)).count() == 0


def test_line_runs_compact_and_keep_every_line(spark):
    runs = line_dedup.LineRuns(spark, fan_in=2)
    for batch in range(5):
        rows = [(h, h, 10 * batch + h % 3) for h in range(batch, batch + 4)]
        runs.add(spark.createDataFrame(rows, "h1 long, h2 long, doc_id long"))
    assert len(runs.runs()) <= 3
    assert {r["h1"]: r["owner"] for r in runs.owners().collect()} == {0: 0, 1: 1, 2: 2, 3: 0, 4: 11, 5: 22, 6: 30, 7: 41}


def test_tokens_match_the_reference_encoder_and_decode_back(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    encoder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["aaaaaaa------- \n\n  \t x", "I'll we've 'tis 日本語 العربية 👩‍👩‍👧 é", "   \u0085a", "1234567 ٣٤ ²½", "\x00\x7f<|endoftext|>"]
    more = docs.sparkSession.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = bpe.decode(bpe.encode(docs.select("doc_id", "text").unionAll(more), path), path).collect()
    want = Counter((i, np.array(encoder.encode_ordinary(t or ""), "<u4").tobytes(), t or "") for i, t in [*texts, *((900 + i, t) for i, t in enumerate(odd))])
    assert Counter((r["doc_id"], bytes(r["token_ids"]), r["decoded_text"]) for r in got) == want
    family = next(r for r in got if r["doc_id"] == 901)
    covered = {c for a, b in zip(family["token_starts"], family["token_ends"], strict=True) for c in range(a, b)}
    assert covered == set(range(len(odd[1])))
    assert bpe.encode(empty(docs), path).count() == 0


def test_long_texts_encode_as_in_one_piece():
    text = prose(1, 3_000)
    assert "".join(bpe._slices(text, 100)) == text
    assert all(not p[0].isspace() or p[0] in " \n" for p in bpe._slices(text, 100))


def test_a_cut_character_decodes_to_a_mark(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    first_byte = bpe.read_ranks(path)["é".encode()[:1]]
    row = spark.createDataFrame([(bytearray(np.array([first_byte], "<u4").tobytes()),), (None,)], "token_ids binary")
    assert {r["decoded_text"] for r in bpe.decode(row, path).collect()} == {"�", ""}


def test_benchmark_passages_are_found_and_cut_out(spark, docs, texts):
    passage = " ".join(prose(3, 200).split()[20:50])
    items = [(1, passage), (2, "one TWO"), (3, ""), (4, None), (5, passage), (6, "never seen words"), (7, prose(9, 40)), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = decontaminate.words(text)
        for i in range(max(1, len(w) - 9) if w and item is not None else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = Counter()
    for i, text in texts:
        w = decontaminate.words(text)
        hit, found = set(), set()
        for a in range(len(w)):
            for n in {len(k) for k in windows}:
                if a + n <= len(w) and tuple(w[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(w[a : a + n])]
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    for most in (1_000_000, 30):  # one automaton, and one for each few items
        got = decontaminate.find_contamination(docs, benchmark, automaton_words=most).collect()
        assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in got) == want
    clean = decontaminate.remove_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()}.isdisjoint({304, 305})
    assert decontaminate.find_contamination(clean, benchmark).where("n_hit > 12").count() == 0
    assert decontaminate.find_contamination(empty(docs), benchmark).count() == 0


def test_near_duplicate_groups(docs, texts):
    sets: dict[int, set] = {}
    for i, text in texts:
        w = lower(text).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), group.get(i)) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty(docs)).count() == 0


def test_long_lists_are_compared_in_blocks(docs, monkeypatch):
    whole = Counter(map(tuple, near_dedup.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_dedup, "BLOCK", 12)
    assert Counter(map(tuple, near_dedup.near_duplicates(docs).collect())) == whole


def test_pipeline_drops_near_duplicates_from_80_percent(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # 176 of 216 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_pipeline_tokens_decode_to_the_texts(spark, docs, texts):
    got = corpus_pipeline.encode(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["decoded_text"]) for r in got) == Counter((i, t or "") for i, t in texts)


def test_repeated_passages_go_after_their_first_place(docs, texts):
    seen, want = set(), {}
    for i, text in sorted((x for x in texts if x[0] is not None and x[0] != 306), key=lambda x: x[0]):
        w, ends = span_dedup.sentence_ends(lower(text))
        starts, gone = [0, *ends[:-1]], set()
        for a in range(len(ends)):
            # Every run of 20 to 60 words: longer ones that repeat are made up of these.
            for b in range(a + 1, len(ends)):
                if ends[b] - starts[a] > 60:
                    break
                if ends[b] - starts[a] >= 20:
                    run = tuple(w[starts[a] : ends[b]])
                    gone |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        want[i] = (len(ends), len(gone))
    got = span_dedup.drop_repeated_passages(docs.where("doc_id is null or doc_id != 306")).collect()
    assert {r["doc_id"]: (r["n_sentences"], r["n_removed"]) for r in got if r["doc_id"] is not None} == want
    text = dict(texts)
    for r in got:
        if r["doc_id"] is not None:
            assert len(text[r["doc_id"]] or "") - len(r["kept_text"]) == sum(b - a for a, b in r["removed"])
    assert span_dedup.drop_repeated_passages(empty(docs)).count() == 0


def test_vector_search_is_exact(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(5)]  # ties
    rows += [(500, None), (501, []), (502, [1.0, None]), (503, [math.nan] * 6), (504, [math.inf] * 6), (None, [1.0] * 6), (505, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    asked = [i for i in whole if i % 7 == 0]
    want = set()
    for q in asked:
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    got = vector_search.top_k(table, table.where("vec_id % 7 = 0"), k=4)
    assert {tuple(r) for r in got.collect()} == want
    assert vector_search.top_k(table.where("false"), table).count() == 0
    assert vector_search.top_k(table, table.where("false")).count() == 0
    assert vector_search.top_k(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_shards_are_balanced_and_numbered(docs, texts):
    got = sharding.assign_shards(docs, shards=3).collect()
    sizes = {i: len((t or "").encode()) + 8 for i, t in texts}
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len((t or "").encode()) + 8) for i, t in texts)
    for shard in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in got if r["doc_id"] in (304, 305)}) == 1
    assert sharding.assign_shards(empty(docs)).count() == 0
    assert len(sizes) == len({r["doc_id"] for r in got})


def test_packing_balances_every_size(monkeypatch, spark):
    monkeypatch.setattr(sharding, "PART_GROUPS", 500)  # several levels of packing
    rows = [(i, prose(i, 5 + i % 60)) for i in range(3_000)] + [(9_000 + i, "a copy of one text " * 9) for i in range(2_000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5)
    totals = got.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    for name in ("bytes", "rows"):
        values = [r[name] for r in totals]
        assert len(values) == 5 and max(values) <= 1.05 * min(values)


def test_equal_texts_stay_together_while_a_shard_can_hold_them(spark):
    rows = [(i, prose(i, 20)) for i in range(600)] + [(1_000 + i, prose(7_000, 20)) for i in range(90)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=6)
    assert got.where("doc_id >= 1000").select("shard").distinct().count() == 1


def test_texts_that_share_an_id_keep_their_links(spark):
    rows = [(1, prose(1, 100)), (1, prose(2, 100)), (2, prose(1, 100) + " x"), (3, prose(2, 100) + " x"), (4, prose(3, 100))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r["doc_id"], r["component_id"]) for r in got.collect()) == {(1, 1): 2, (2, 1): 1, (3, 1): 1, (4, 4): 1}


def test_hardly_any_link_at_the_threshold_is_lost():
    draw, sets = random.Random(2), []
    for _ in range(3_000):
        values = np.array(draw.sample(range(1, 2**63), 200), dtype=np.uint64)
        sets += [np.sort(values[:185]), np.sort(values[15:])]  # 170 of 200 values in common
    found = 0
    for i in range(0, len(sets), 2):
        found += len(near_dedup.linked(np.array([i, i + 1]), np.array([0, 0]), sets[i : i + 2], 85))
    assert found == 3_000


def test_vectors_of_any_finite_size_take_part(spark):
    rows = [(0, [1e300, 0.0]), (1, [1.0, 1.0]), (2, []), (3, [-1e300, 2.0]), (4, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 1")).orderBy("rank").collect()]
    assert got == [(1, 1, 0, 2**63 - 1), (1, 2, 2, 0), (1, 3, 3, -(2**63))]


@pytest.mark.parametrize("block_rows", [2_000, 20])
def test_katz_model_matches_a_plain_one(docs, texts, monkeypatch, block_rows):
    monkeypatch.setattr(katz, "BLOCK_ROWS", block_rows)
    corpus = {n: [lower(t).split() + ["</s>"] for i, t in texts if i is not None and i % 2 == n] for n in (0, 1)}
    words = Counter(w for t in corpus[0] for w in t)
    runs = {n: Counter(g for t in corpus[0] for g in zip(*(["<s>", *t][k:] for k in range(n)))) for n in (2, 3)}
    kept = {n: katz.good_turing(Counter(runs[n].values())) for n in runs}
    total = sum(words.values()) + len(words) + 1
    after: dict[tuple, dict] = {}
    for n in runs:
        for run, count in runs[n].items():
            after.setdefault(run[:-1], {})[run[-1]] = count

    @cache
    def shares(before):
        """What the words seen after ``before`` get, and the weight of backing off for the others."""
        seen, followed = after[before], sum(after[before].values())
        given = {w: (kept[len(before) + 1][n] if n <= katz.RELIABLE else 1) * n / followed for w, n in seen.items()}
        left, free = max(1 - sum(given.values()), 0.5 / followed), 1 - sum(chance(before[1:], w) for w in seen)
        over = sum(given.values()) + left
        return {w: p / over for w, p in given.items()}, left / free / over

    def chance(before, word):
        if not before:
            return (words[word] + 1) / total
        if before not in after:
            return chance(before[1:], word)
        given, weight = shares(before)
        return given[word] if word in given else weight * chance(before[1:], word)

    for before in [("<s>",), *list(after)[:5], *list(after)[-5:]]:
        assert math.isclose(sum(chance(before, w) for w in words) + chance(before, "never seen"), 1)
    got = katz.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == len(texts)
    text = dict(texts)
    for r in got:
        tokens = lower(text[r["doc_id"]]).split() + ["</s>"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), sum(words.values()))
        assert math.isclose(r["base_score"], sum(math.log10((words[w] + 1) / total) for w in tokens), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(chance(tuple(["<s>", *tokens][max(0, i - 1) : i + 1]), w)) for i, w in enumerate(tokens)), rel_tol=1e-9)
    assert katz.score_texts(empty(docs), F.lit(True)).count() == 0
    assert katz.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_katz_model_leaves_blocks_of_texts_in_place(docs):
    plan = katz.score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == 1  # that of the answers


def test_words_are_told_apart_beyond_a_zero_character():
    # Made-up texts.
    part = pd.DataFrame({"doc_id": [1, 2, 3], "text": ["a\0b a\0c A\0B", None, " "]})
    found = katz._Block(katz._read(part))
    assert found.lengths.tolist() == [4, 1, 1]
    assert found.word[0] == found.word[2] != found.word[1]


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(5)
    vocabulary = [(f"t{i}", int(n)) for i, n in enumerate(rng.integers(5, 500, 60))]

    def counts():
        chosen = np.minimum(rng.geometric(0.08, rng.integers(0, 9)), 60) - 1
        return {f"t{i}": int(rng.integers(1, 4)) for i in chosen.tolist()}

    examples = [(i, i % 2, counts()) for i in range(900)]
    examples += [(900 + i, 1, {"t1": 1, "t2": 2}) for i in range(300)]  # a large group of equal ones
    index = toxicity.ExampleIndex(vocabulary, 1200, examples)
    dense = np.zeros((len(examples), 60))
    for i, (_, _, found) in enumerate(examples):
        at, weights = index.vector(found)
        dense[i, at] = weights
    for found in [{"t1": 1}, {"t1": 1, "t2": 2}, {"t59": 1}, *(counts() for _ in range(60))]:
        at, weights = index.vector(found)
        if not len(at):
            continue
        similar = dense[:, at] @ weights
        nearest = index.nearest(at, weights)
        expected = np.sort(similar[similar > 0])[::-1][: toxicity.NEAREST]
        assert np.allclose([s for s, _ in nearest], expected)
        assert np.allclose([similar[index.docs[i]] for _, i in nearest], expected)


def test_calibration_rises_and_handles_ties():
    fit = labelled.Calibration(np.array([1.0, 1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0, 1.0]))
    out = fit(np.linspace(0, 5, 50))
    assert (np.diff(out) >= 0).all() and 0 <= out[0] and out[-1] <= 1
    assert labelled.Calibration(np.array([]), np.array([]))(np.array([1.0])).tolist() == [0.5]


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_held_out_documents(data_root, spark, kind):
    base = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    held = labelled.remainder(F.col("doc_id"), 3) == 1
    if kind == "toxicity":
        scored, label = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held))).withColumn("s", F.col("toxicity")), "toxic"
    else:
        scored, label = quality.score_quality(docs, quality.learn(docs, labels.where(~held))).withColumn("s", F.col("quality_score")), "quality"
    rows = scored.join(labels, "doc_id").where(held & F.col(label).isNotNull()).select((F.col("s") >= 0.5).cast("int").alias("p"), F.col(label).alias("y")).collect()
    for y in (0, 1):
        right = [r["p"] == y for r in rows if r["y"] == y]
        assert sum(right) >= 0.85 * len(right)


def test_ordinary_texts_have_neighbours_and_frequencies_cover_all_documents(spark, data_root):
    base = str(data_root / "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    index = toxicity.learn(docs, labels)
    texts = [r["text"] for r in docs.select("text").collect()]
    found = [toxicity.terms(t).keys() for t in texts]
    for term, at in index.at.items():
        n = sum(term in f for f in found)
        assert np.isclose(index.idf[at], np.log((1 + len(texts)) / (1 + n)) + 1)
    near = toxicity.score_toxicity(docs, index).where("toxicity < 0.5").selectExpr("avg(int(size(toxicity_evidence) > 0))").first()[0]
    assert near >= 0.9


def test_classifiers_without_labels_and_with_odd_texts(spark, docs):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    for some in (labels, labels.where("false")):
        toxic = toxicity.score_toxicity(docs, toxicity.learn(docs, some))
        good = quality.score_quality(docs, quality.learn(docs, some))
        assert toxic.where("toxicity between 0 and 1").count() == good.where("quality_score between 0 and 1").count() == docs.count()


