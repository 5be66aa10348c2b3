"""What the text classifiers share: labelled samples and an optimizer."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int, characters: int) -> list[Row]:
    """``text`` and ``label`` of at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label``; a hash of doc_id chooses before any
    text is read. Of long texts come ``characters`` in a row, from a place that
    the hash gives. Null labels and texts are left out.
    """
    drawn = labels.where("label is not null").select("doc_id", "label", F.xxhash64("doc_id", F.lit(11)).alias("draw"))
    kinds = [r.label for r in drawn.select("label").distinct().collect()]
    # each task passes on no more than it may have to give
    chosen = [drawn.where(F.col("label") == x).orderBy("draw", "doc_id").limit(per_label) for x in kinds]
    drawn = reduce(DataFrame.union, chosen, drawn.limit(0))
    place = F.expr(f"cast(1 + pmod(draw, greatest(length(text) - {characters}, 0) + 1) as int)")
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return sorted(texts.select("label", F.substr("text", place, F.lit(characters)).alias("text")).collect(), key=lambda x: (str(x.label), x.text))


def sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """A table of ``count`` rows, each the sum of the ``values`` given for it."""
    out = np.zeros((count, values.shape[1]), np.float32)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        out[rows[order[starts]]] = np.add.reduceat(values[order], starts)
    return out


class Adam:
    """Steps down the gradients of named arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(x) for k, x in weights.items()}
        self.square = {k: np.zeros_like(x) for k, x in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
