"""Score texts for quality from statistics of their characters, words and lines.

Random Fourier features stand in for a Gaussian kernel over the statistics. Partitions add up
their part of the normal equations, the ridge solution scores every text, and isotonic
regression turns scores into the chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.labelled import Calibration, labelled_texts

#: Labelled texts that are learned from, and random features.
EXAMPLES, FEATURES = 20_000, 256
#: Width of the kernel in standard deviations of the statistics, and weight of the ridge.
WIDTH, RIDGE = 3.0, 1e-3
#: Normal equations that reach the driver, each of a fixed size.
SUMS = 16

_BYTES = np.arange(256)
_KINDS = np.stack(
    [
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),
        np.isin(_BYTES, list(b".,;:'\"-()?")),
        (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b".,;:'\"-()?")) & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122)),
        _BYTES >= 128,
        _BYTES == 10,
    ]
).astype(np.float64)


def statistics(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, and how long and how varied words and lines are."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words, lines = text.split(), text.split("\n")
    size, count = max(1, len(data)), max(1, len(words))
    kinds = _KINDS @ np.bincount(data, minlength=256) / size
    distinct = len(set(words))
    return np.concatenate(
        [
            np.sqrt(kinds),
            [
                np.log1p(len(data)),
                np.log1p(len(text) / count),
                np.log1p(distinct) / np.log1p(count),
                distinct / count,
                len(set(lines)) / len(lines),
                np.log1p(count / len(lines)),
            ],
        ]
    )


@dataclass
class KernelFeatures:
    """Random Fourier features of standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    features: int = FEATURES

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        directions = draw.normal(size=(stats.shape[1], self.features)) / WIDTH
        phases = draw.uniform(0, 2 * np.pi, self.features)
        waves = np.sqrt(2 / self.features) * np.cos((stats - self.mean) / self.spread @ directions + phases)
        return np.concatenate([waves, np.ones((len(stats), 1))], axis=1)


@dataclass
class QualityModel:
    features: KernelFeatures
    weights: np.ndarray
    calibration: Calibration

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return self.calibration(self.features(stats) @ self.weights)


def learn(docs: DataFrame, labels: DataFrame, *, label: str = "quality", most_examples: int = EXAMPLES) -> QualityModel:
    """A model of at most ``most_examples`` labelled documents. Without any, every score is 0.5."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(stats, pa.list_(pa.float64())), batch.column(2)], names=["stats", "label"])

    sample = labelled_texts(docs, labels, label, most_examples).mapInArrow(measured, "stats array<double>, label int")
    sample = sample.persist()
    width = len(statistics(""))
    moments = sample.agg(
        *[F.avg(F.get("stats", F.lit(i))).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(width)],
    ).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(width)])
    spread = np.array([moments[f"s{i}"] or 1.0 for i in range(width)])
    features = KernelFeatures(mean, spread)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if batch.num_rows:
                z = features(np.array(batch.column(0).to_pylist()))
                left += z.T @ z
                right += z.T @ np.array(batch.column(1).to_pylist(), dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()]), pa.array([right.tobytes()])], names=["left", "right"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [0.0, 0.0]
        for batch in batches:
            for i in (0, 1):
                for part in batch.column(i):
                    sides[i] = sides[i] + np.frombuffer(part.as_py())
        if not isinstance(sides[0], float):
            yield pa.RecordBatch.from_arrays([pa.array([s.tobytes()]) for s in sides], names=["left", "right"])

    schema = "left binary, right binary"
    parts = sample.mapInArrow(equations, schema).repartition(SUMS).mapInArrow(summed, schema).collect()
    left = sum((np.frombuffer(p["left"]) for p in parts), np.zeros((FEATURES + 1) ** 2)).reshape(FEATURES + 1, -1)
    right = sum((np.frombuffer(p["right"]) for p in parts), np.zeros(FEATURES + 1))
    rows = sample.collect()
    weights = np.linalg.solve(left + RIDGE * max(1, len(rows)) / FEATURES * np.eye(FEATURES + 1), right)
    stats = np.array([r["stats"] for r in rows]).reshape(-1, width)
    calibration = Calibration(features(stats) @ weights, np.array([r["label"] for r in rows], dtype=np.float64))
    sample.unpersist()
    return QualityModel(features, weights, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1 (higher: better).

    Only ``text`` is read; other columns are kept, and one named as the new one is replaced. A null
    text counts as an empty one. Repeated rows are scored alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return docs.withColumn("quality_score", score("text"))
