"""What the classifiers share: bounded labelled samples and calibration of raw scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text modulo ``parts``: a fixed split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, drawn by a hash of their ids.

    Labels that are null and documents without an id are left out; of repeated labels one counts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
    drawn = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


class Calibration:
    """Isotonic regression: the rising step function nearest to the labels, straight between steps."""

    def __init__(self, raw: np.ndarray, labels: np.ndarray):
        values, at = np.unique(raw, return_inverse=True)
        weight = np.bincount(at, minlength=len(values)).astype(np.float64)
        mean = np.bincount(at, weights=labels, minlength=len(values)) / np.maximum(weight, 1)
        steps: list[list[float]] = []  # first raw score, last raw score, weight, mean label
        for x, w, y in zip(values, weight, mean, strict=True):
            steps.append([x, x, w, y])
            while len(steps) > 1 and steps[-2][3] >= steps[-1][3]:
                _, last, w2, y2 = steps.pop()
                _, _, w1, y1 = steps[-1]
                steps[-1][1:] = [last, w1 + w2, (w1 * y1 + w2 * y2) / (w1 + w2)]
        # Half a label of each kind keeps small steps away from certainty.
        self.x = np.array([x for a, b, _, _ in steps for x in (a, b)])
        self.y = np.array([y for _, _, w, m in steps for y in 2 * [(w * m + 0.5) / (w + 1)]])
        self.y = np.maximum.accumulate(self.y) if len(self.y) else self.y

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.x, self.y) if len(self.x) else np.full(len(raw), 0.5)
