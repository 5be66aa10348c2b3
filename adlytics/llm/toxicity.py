"""Toxicity scores by a bidirectional gated recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlytics.llm import hashing
from adlytics.llm.training import Adam, labelled_sample, sum_rows

#: Words of a window, and from one window to the next: a quarter overlaps.
WINDOW, STRIDE = 32, 24
HIDDEN, INPUT = 8, 12
WORD_ROWS, CHARACTER_ROWS = 1 << 14, 1 << 12

#: Bounds of the sample that the network is trained on. Only texts of book length
#: are cut, since the passage that makes a text toxic may stand anywhere in it.
TEXTS_PER_LABEL, CHARACTERS = 1500, 1_000_000

#: Separators of words: all ASCII but letters and digits.
SEPARATORS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Windows:
    """Distinct words of some texts, and their windows.

    ``word`` has a row of the word table for each distinct word; its characters
    are rows ``characters`` from ``begin`` on. ``at`` has a distinct word for each
    place of a window, or one past the last for none. ``first`` tells where each
    text's windows start."""

    word: np.ndarray
    characters: np.ndarray
    begin: np.ndarray
    at: np.ndarray
    first: np.ndarray


def windows_of(texts: pa.Array) -> Windows:
    found = hashing.words(texts, SEPARATORS)
    distinct, example, which = np.unique(found.hash, return_index=True, return_inverse=True)
    size = found.end[example] - found.begin[example]
    begin = np.concatenate([[0], np.cumsum(size)])
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], size)
    at = inside + np.repeat(found.begin[example], size)
    data = np.append(found.data, np.uint8(0)).astype(np.uint32)
    before = np.where(inside > 0, data[at - 1], 0)
    after = np.where(inside + 1 < np.repeat(size, size), data[at + 1], 0)
    threes = (before * 65599 + data[at]) * 65599 + after
    characters = (threes * np.uint32(2654435761) >> np.uint32(16)) % CHARACTER_ROWS

    words = np.diff(found.first)
    count = np.where(words > 0, np.maximum(-(-(words - WINDOW + STRIDE) // STRIDE), 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(found.first[:-1] - first[:-1] * STRIDE, count) + np.arange(first[-1]) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    which = np.append(which, len(distinct))
    places = np.where(place < np.repeat(found.first[1:], count)[:, None], which[np.minimum(place, len(which) - 1)], len(distinct))
    return Windows((distinct % np.uint64(WORD_ROWS)).astype(np.int64), characters, begin, places, first)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentNetwork:
    """Word and character inputs, a recurrent layer each way, attention pooling.

    ``slope`` and ``shift`` turn a text's highest window score into a
    probability; ``floor`` is the window score of a text without words."""

    slope, shift, floor = 1.0, 0.0, -5.0

    def __init__(self):
        dice = np.random.default_rng(3)
        shapes = {"word": (WORD_ROWS, INPUT), "character": (CHARACTER_ROWS, INPUT), "pool": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
        for way in ("forth", "back"):
            shapes |= {f"{way}.input": (INPUT, 3 * HIDDEN), f"{way}.state": (HIDDEN, 3 * HIDDEN)}
        self.weights = {k: dice.normal(0, 0.25, x).astype(np.float32) for k, x in shapes.items()}
        self.weights |= {"bias": np.zeros(1, np.float32), "forth.bias": np.zeros(3 * HIDDEN, np.float32), "back.bias": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, x: Windows) -> np.ndarray:
        """A vector for each distinct word, and zeros for none."""
        out = np.zeros((len(x.word) + 1, INPUT), np.float32)
        if len(x.word):
            letters = np.add.reduceat(self.weights["character"][x.characters], x.begin[:-1])
            out[:-1] = self.weights["word"][x.word] + letters / np.diff(x.begin)[:, None]
        return out

    def _layer(self, way: str, inputs: np.ndarray, at: np.ndarray, kept: list | None) -> np.ndarray:
        """States (place, window, unit); ``kept`` gets what the gradients need."""
        given = inputs @ self.weights[f"{way}.input"] + self.weights[f"{way}.bias"]
        state, states = np.zeros((len(at), HIDDEN), np.float32), np.empty((WINDOW, len(at), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "forth" else reversed(range(WINDOW)):
            new, old = given[at[:, t]], state @ self.weights[f"{way}.state"]
            gates = sigmoid(new[:, : 2 * HIDDEN] + old[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(new[:, 2 * HIDDEN :] + reset * old[:, 2 * HIDDEN :])
            if kept is not None:
                kept.append((t, state, old[:, 2 * HIDDEN :], keep, reset, fresh))
            state = states[t] = fresh + keep * (state - fresh)
        return states

    def scores(self, inputs: np.ndarray, at: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """A score for each window."""
        steps = {"forth": None, "back": None} if kept is None else {"forth": [], "back": []}
        states = np.concatenate([self._layer(way, inputs, at, own) for way, own in steps.items()], 2)
        weight = states @ self.weights["pool"]
        weight[at.T == len(inputs) - 1] = -1e9
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if kept is not None:
            kept |= steps | {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, x: Windows, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        inputs, kept = self.inputs(x), {}
        error = ((sigmoid(self.scores(inputs, at, kept)) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        to_weight = weight * (np.einsum("bh,tbh->tb", to_pooled, states) - (to_pooled * pooled).sum(1))
        out["pool"] = np.einsum("tb,tbh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.weights["pool"]
        to_inputs = np.zeros_like(inputs)
        for i, way in enumerate(("forth", "back")):
            self._back(way, kept[way], to_states[:, :, i * HIDDEN : (i + 1) * HIDDEN], inputs, at, to_inputs, out)
        to_inputs = to_inputs[:-1]
        out["word"] = sum_rows(x.word, to_inputs, WORD_ROWS)
        size = np.diff(x.begin)
        out["character"] = sum_rows(x.characters, np.repeat(to_inputs / size[:, None], size, 0), CHARACTER_ROWS)
        return out

    def _back(self, way: str, kept: list, to_states: np.ndarray, inputs: np.ndarray, at: np.ndarray, to_inputs: np.ndarray, out: dict) -> None:
        matrix, onward = self.weights[f"{way}.state"], np.zeros((len(at), HIDDEN), np.float32)
        to_new, to_matrix = np.empty((len(at), WINDOW, 3 * HIDDEN), np.float32), np.zeros_like(matrix)
        for t, state, old, keep, reset, fresh in reversed(kept):
            error = onward + to_states[t]
            to_fresh = error * (1 - keep) * (1 - fresh * fresh)
            to_keep = error * (state - fresh) * keep * (1 - keep)
            to_reset = to_fresh * old * reset * (1 - reset)
            to_new[:, t] = np.concatenate([to_keep, to_reset, to_fresh], 1)
            to_old = np.concatenate([to_keep, to_reset, to_fresh * reset], 1)
            to_matrix += state.T @ to_old
            onward = error * keep + to_old @ matrix.T
        to_given = sum_rows(at.ravel(), to_new.reshape(-1, 3 * HIDDEN), len(inputs))
        out |= {f"{way}.state": to_matrix, f"{way}.input": inputs.T @ to_given, f"{way}.bias": to_given.sum(0)}
        to_inputs += to_given @ self.weights[f"{way}.input"].T

    def highest(self, x: Windows) -> np.ndarray:
        """The highest window score of each text."""
        scores = np.append(self.window_scores(x), self.floor)
        return np.where(np.diff(x.first) > 0, np.maximum.reduceat(scores, x.first[:-1]), self.floor)

    def window_scores(self, x: Windows) -> np.ndarray:
        inputs = self.inputs(x)
        return np.concatenate([self.scores(inputs, x.at[k : k + 2048]) for k in range(0, len(x.at), 2048)] or [np.zeros(0)])

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * highest + self.shift)


def train(texts: list[str], labels: np.ndarray, weight: np.ndarray, rounds: int = 10) -> RecurrentNetwork:
    """Learns from whole texts which windows make them toxic.

    In each round a text is stood for by the windows that score highest so far:
    one of a toxic text, up to three of others. ``weight`` tells how many texts
    each stands for when scores are turned into probabilities, which every fifth text is kept for.
    """
    network, x = RecurrentNetwork(), windows_of(pa.array(texts, pa.string()))
    optimizer, dice = Adam(network.weights, 0.01), np.random.default_rng(4)
    spared = np.arange(len(labels)) % 5 == 4  # to calibrate on texts that were not learnt
    filled = np.flatnonzero((np.diff(x.first) > 0) & ~spared)
    for turn in range(rounds if len(filled) else 0):
        # in the first rounds nothing is known yet: any window may be the one
        score, most = (network.window_scores(x), 1) if turn > 1 else (dice.random(len(x.at)), 4)
        best = [x.first[i] + np.argsort(-score[x.first[i] : x.first[i + 1]])[: most if labels[i] else 4] for i in filled]
        rows, wanted = np.concatenate(best), np.repeat(labels[filled], [len(b) for b in best])
        for _ in range(2):
            order = dice.permutation(len(rows))
            for part in np.array_split(order, -(-len(order) // 128)):
                used, at = np.unique(x.at[rows[part]], return_inverse=True)
                optimizer.step(network.gradients(_only(x, used), _places(at, used, x), wanted[part]))
    network.floor = float(np.min(network.highest(x), initial=0.0))
    _calibrate(network, network.highest(x)[spared], labels[spared], weight[spared])
    return network


def _only(x: Windows, used: np.ndarray) -> Windows:
    """The same with the ``used`` distinct words only."""
    used = used[used < len(x.word)]
    size = np.diff(x.begin)[used]
    begin = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(begin[-1]) + np.repeat(x.begin[used] - begin[:-1], size)
    return Windows(x.word[used], x.characters[at], begin, x.at, x.first)


def _places(at: np.ndarray, used: np.ndarray, x: Windows) -> np.ndarray:
    """Places among the used words, none being one past the last of them."""
    return np.minimum(at.reshape(-1, WINDOW), np.sum(used < len(x.word)))


def _calibrate(network: RecurrentNetwork, score: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
    """Logistic regression of the label on the highest score, by Newton's method."""
    columns, b = np.stack([score, np.ones_like(score)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(columns @ b)
        slope = columns.T @ (weight * (p - labels)) + 0.01 * b
        curve = (columns * (weight * p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2)
        b = b - np.clip(np.linalg.solve(curve, slope), -1, 1)
    network.slope, network.shift = max(float(b[0]), 0.0), float(b[1])


def train_on(documents: DataFrame, labels: DataFrame) -> RecurrentNetwork:
    """Trains on a sample of the documents that ``labels`` (``doc_id``, ``label``
    0 or 1) judges."""
    counts = {r.label: r["count"] for r in labels.where("label is not null").groupBy("label").count().collect()}
    sample = labelled_sample(documents, labels, TEXTS_PER_LABEL, CHARACTERS)
    labels = np.array([float(x.label) for x in sample])
    drawn = {k: np.sum(labels == k) for k in counts}
    return train([x.text for x in sample], labels, np.array([counts[x.label] / drawn[x.label] for x in sample]))


def toxicity_of(documents: DataFrame, network: RecurrentNetwork) -> DataFrame:
    """Per row of ``documents``: ``doc_id`` and ``score``, the probability that it
    is toxic.

    All overlapping windows of a text are scored and the highest counts. Texts
    that are null or have no word score as the least suspicious text seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                score = network.probability(network.highest(windows_of(part["text"])))
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(score.astype(np.float64))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
