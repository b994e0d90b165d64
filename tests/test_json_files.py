"""JSON-array files read by many tasks, against Python's own parser. All records are made up for the test."""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from panelyze.sources.json_files import read_json_arrays

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()), T.StructField("c", T.StringType())])
TEXTS = ["}", "{[", '"', "\\", '\\"}', "],[", "é 日本 👩‍👧", "\n", ", ", "x" * 90, "", "}}}}"]


@pytest.fixture
def small_ranges(spark):
    """Cut files into ranges of about 150 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "150b", "spark.sql.files.openCostInBytes": "1b"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def record(draw: random.Random) -> dict:
    text = "".join(draw.choice(TEXTS) for _ in range(draw.randrange(5)))
    nested = {text: [{"}": 1}, text, None, True], "n": {}}
    values = {"a": draw.choice([text, None, nested]), "b": draw.choice([1.5, None, -2e-7, 3]), "other": text, "c": draw.choice([text, 12])}
    return {k: v for k, v in values.items() if draw.random() < 0.9}


def expected(rows: list[dict]) -> Counter:
    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    return Counter((text(r.get("a")), r.get("b"), text(r.get("c"))) for r in rows)


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"ensure_ascii": False, "separators": (",", ":")}])
def test_files_cut_anywhere_give_all_records(spark, tmp_path, small_ranges, layout):
    draw = random.Random(len(layout))
    files = [[record(draw) for _ in range(n)] for n in (0, 1, 2, 150, 40)]
    for i, rows in enumerate(files):
        (tmp_path / f"{i}.json").write_text(json.dumps(rows, **layout), encoding="utf-8")
    found = read_json_arrays(spark, str(tmp_path), SCHEMA)
    assert found.rdd.getNumPartitions() > 20
    assert Counter(map(tuple, found.collect())) == expected([r for rows in files for r in rows])


def test_numbers_stay_as_written(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": 2.50, "b": 2.50, "c": 1E+3}]\n')
    assert [tuple(r) for r in read_json_arrays(spark, str(tmp_path), SCHEMA).collect()] == [("2.50", 2.5, "1E+3")]


GOOD = '{"a": "x", "b": 1}'


@pytest.mark.parametrize(
    "text",
    [
        "", " ", "{}", GOOD, "null", "[", "]", "[1]", '["a}b"]', "[null]", "[[]]",
        f"[{GOOD}", f"[{GOOD}]}}", f"[{GOOD}] <html>", f"[{GOOD}][{GOOD}]", f"[{GOOD}] {GOOD}", f"[{GOOD},]", f"[,{GOOD}]", f"[{GOOD} {GOOD}]", f"[{GOOD}, 1]",
        f"[1, {GOOD}]", f"x[{GOOD}]", '[{"a": NaN}]', '[{"a": }]', '[{"a": "x]', '[{"b": "x"}]', '[{"a": [}]}]',
    ],
)
def test_anything_but_one_array_of_records_fails(spark, tmp_path, text):
    (tmp_path / "good.json").write_text(f"[{GOOD}]")
    (tmp_path / "odd.json").write_text(text)
    with pytest.raises(Exception, match="JSON|CAST_INVALID|Expecting"):
        read_json_arrays(spark, str(tmp_path), SCHEMA).collect()


def test_compressed_files_give_all_records(spark, tmp_path):
    draw = random.Random(7)
    files = [[record(draw) for _ in range(n)] for n in (0, 1, 60)]
    for i, rows in enumerate(files):
        (tmp_path / f"{i}.json.gz").write_bytes(gzip.compress(json.dumps(rows, indent=i or None).encode() + b"\n" * i))
    (tmp_path / "plain.json").write_text(f"[{GOOD}]")
    found = read_json_arrays(spark, str(tmp_path), SCHEMA)
    assert Counter(map(tuple, found.collect())) == expected([json.loads(GOOD), *(r for rows in files for r in rows)])


@pytest.mark.parametrize("text", ["", "{}", GOOD, "[", "[1]", f"[{GOOD}", f"[{GOOD}]}}", "[]}", f"[{GOOD}][{GOOD}]", f"[{GOOD}] {GOOD}"])
def test_compressed_files_of_another_shape_fail(spark, tmp_path, text):
    (tmp_path / "good.json.gz").write_bytes(gzip.compress(f"[{GOOD}]".encode()))
    (tmp_path / "odd.json.gz").write_bytes(gzip.compress(text.encode()))
    with pytest.raises(Exception, match="JSON|Expecting"):
        read_json_arrays(spark, str(tmp_path), SCHEMA).collect()


def test_a_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_json_arrays(spark, str(tmp_path / "missing"), SCHEMA)
