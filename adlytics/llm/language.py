"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlytics.llm import hashing
from adlytics.llm.training import Adam, labelled_sample

WIDTHS, FILTERS, WINDOW = (2, 3, 4), 8, 128
#: Neighbouring windows share what the widest filter needs to see every place.
PLACES = STRIDE = WINDOW - max(WIDTHS) + 1
UNKNOWN = "und"

#: Bounds of the sample that the network is trained on.
TEXTS_PER_LANGUAGE, CHARACTERS = 400, 3000


def windows_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, padded with zeros: the bytes, how many of them are
    text, and where each text's windows start."""
    size = np.diff(starts)
    count = np.maximum(-(-(size - WINDOW + STRIDE) // STRIDE), (size > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(starts[:-1] - first[:-1] * STRIDE, count) + np.arange(first[-1]) * STRIDE
    left = np.minimum(np.repeat(starts[1:], count) - at, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[at]
    return np.where(np.arange(WINDOW) < left[:, None], windows, np.uint8(0)), left, first


class ByteConvolution:
    """Filters of several widths, maximum pooling and softmax.

    Bytes enter one-hot, so a filter is a table of a weight per byte and place.
    """

    def __init__(self, languages: list[str]):
        self.languages, dice = languages, np.random.default_rng(1)
        self.weights = {f"{w}.{k}": dice.normal(0, 0.1, (256, FILTERS)).astype(np.float32) for w in WIDTHS for k in range(w)}
        self.weights["dense"] = dice.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def activations(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """The filters of each width at all places of each window."""
        for width in WIDTHS:
            yield sum(self.weights[f"{width}.{k}"][windows[:, k : k + PLACES]] for k in range(width))

    def pairwise(self) -> Callable[[np.ndarray], np.ndarray]:
        """The same network for many windows: it looks up two bytes at once."""
        w = self.weights
        two = lambda width, k: (w[f"{width}.{k}"][:, None] + w[f"{width}.{k + 1}"]).reshape(-1, FILTERS)
        near = np.concatenate([two(2, 0), two(3, 0), two(4, 0)], 1)
        far = np.concatenate([np.repeat(w["3.2"], 256, 0), two(4, 2)], 1)

        def log_probabilities(windows: np.ndarray) -> np.ndarray:
            pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
            total = near.take(pairs[:, :PLACES], 0)
            total[:, :, FILTERS:] += far.take(pairs[:, 2 : 2 + PLACES], 0)
            return self._log_softmax(np.maximum(total.max(1), 0))

        return log_probabilities

    def _log_softmax(self, hidden: np.ndarray) -> np.ndarray:
        score = hidden @ self.weights["dense"] + self.weights["bias"]
        score -= score.max(1, keepdims=True)
        return score - np.log(np.exp(score).sum(1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        active = list(self.activations(windows))
        where, pooled = [x.argmax(1) for x in active], np.concatenate([x.max(1) for x in active], 1)
        hidden = np.maximum(pooled, 0)
        error = np.exp(self._log_softmax(hidden))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        out = {"dense": hidden.T @ error, "bias": error.sum(0)}
        back = (error @ self.weights["dense"].T) * (pooled > 0)
        filters, rows = np.arange(FILTERS), np.arange(len(windows))[:, None]
        for i, width in enumerate(WIDTHS):
            for k in range(width):
                out[f"{width}.{k}"] = table = np.zeros((256, FILTERS), np.float32)
                np.add.at(table, (windows[rows, where[i] + k], filters), back[:, i * FILTERS : (i + 1) * FILTERS])
        return out


def train(texts: list[str], languages: list[str], epochs: int = 4) -> ByteConvolution:
    names = sorted(set(languages))
    network = ByteConvolution(names)
    if len(names) < 2:
        return network
    data, starts = hashing.text_bytes(pa.array(texts, pa.string()))
    windows, _, first = windows_of(hashing.LOWER[data], starts)
    labels = np.repeat([names.index(x) for x in languages], np.diff(first))
    optimizer, dice = Adam(network.weights, 0.01), np.random.default_rng(2)
    for _ in range(epochs):
        for rows in np.array_split(dice.permutation(len(labels)), -(-len(labels) // 128)):
            optimizer.step(network.gradients(windows[rows], labels[rows]))
    return network


def train_on(documents: DataFrame, labels: DataFrame) -> ByteConvolution:
    """Trains on a sample of the documents that ``labels`` (``doc_id``, ``label``)
    names the language of."""
    sample = labelled_sample(documents, labels, TEXTS_PER_LANGUAGE, CHARACTERS)
    return train([x.text for x in sample], [x.label for x in sample])


def language_of(documents: DataFrame, network: ByteConvolution) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``lang_pred`` and ``score``.

    All windows of a text are judged; the language with the highest mean log
    probability wins, and ``score`` is its share after normalisation. Texts that
    are null or have no letter, and all texts if nothing was learnt, are ``und``
    with score 0. Texts of two languages get the one that fills more windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = network.pairwise()
        for batch in batches:
            for part in hashing.slices(batch, "text", 1 << 20):
                data, starts = hashing.text_bytes(part["text"])
                windows, size, first = windows_of(hashing.LOWER[data], starts)
                logs = np.zeros((len(windows) + 1, max(1, len(network.languages))))
                for at in range(0, len(windows) if network.languages else 0, 256):
                    logs[at : at + 256][: len(windows) - at] = judge(windows[at : at + 256]) * size[at : at + 256, None]
                sums = np.add.reduceat(logs, first[:-1]) / np.maximum(1, np.add.reduceat(np.append(size, 1), first[:-1]))[:, None]
                share = np.exp(sums - sums.max(1, keepdims=True))
                share /= share.sum(1, keepdims=True)
                known = [bool(network.languages) and any(map(str.isalpha, x.as_py() or "")) for x in part["text"]]
                best = share.argmax(1)
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array([network.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)], pa.string()),
                    "score": pa.array(np.where(known, share.max(1), 0.0)),
                })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
