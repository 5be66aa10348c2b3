import random

import numpy as np
import pyarrow as pa

from adlytics.llm import language, toxicity

LETTERS = {"aa": "abcdefgh ", "bb": "efghijkl ", "cc": "äöüßabcd "}


def written(dice, letters, size):
    return "".join(dice.choices(letters, k=size))


def test_language_on_held_out_and_odd_texts(spark):
    dice = random.Random(6)
    rows = [(3 * i + k, written(dice, LETTERS[lang], dice.choice([40, 150, 900])), lang, "x") for i in range(60) for k, lang in enumerate(LETTERS)]
    schema = "doc_id bigint, text string, label string, score string"
    documents = spark.createDataFrame(rows, schema)
    network = language.train_on(documents, documents)
    fresh = [(i, written(dice, x, 300), k, "x") for i, (k, x) in enumerate(LETTERS.items())]
    fresh += [(10, None, "und", None), (11, "", "und", None), (12, "12 ?", "und", None), (None, written(dice, LETTERS["bb"], 50_000), "bb", None)]
    found = language.language_of(spark.createDataFrame(fresh, schema), network).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[2] for r in fresh}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.train_on(documents, documents.limit(0))
    assert {r.lang_pred for r in language.language_of(spark.createDataFrame(fresh, schema), nothing).collect()} == {"und"}


def test_two_byte_tables_give_the_same_probabilities():
    network = language.ByteConvolution(["a", "b", "c"])
    windows = np.random.default_rng(0).integers(0, 256, (5, language.WINDOW)).astype(np.uint8)
    hidden = np.maximum(np.concatenate([x.max(1) for x in network.activations(windows)], 1), 0)
    assert np.allclose(network.pairwise()(windows), network._log_softmax(hidden), atol=1e-5)


def test_recurrent_gradients_match_differences():
    x = toxicity.windows_of(pa.array(["one two three", "two four " * 20]))
    network, labels = toxicity.RecurrentNetwork(), np.array([1.0, 0.0, 1.0])[: len(x.at)]
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss():
        score = network.scores(network.inputs(x).astype(np.float64), x.at)
        return np.mean(np.log1p(np.exp(score)) - labels * score)

    given = network.gradients(x, x.at, labels)
    for name, row in (("forth.state", 3), ("back.input", 2), ("pool", 1), ("out", 9), ("word", x.word[0]), ("character", x.characters[0]), ("forth.bias", 4)):
        weight = network.weights[name].reshape(len(network.weights[name]), -1)
        differences = []
        for change in (0.01, -0.01):
            weight[row, 0] += change
            differences.append(loss())
            weight[row, 0] -= change
        wanted = (differences[0] - differences[1]) / 0.02
        assert abs(given[name].reshape(weight.shape)[row, 0] - wanted) < 1e-4 + 0.02 * abs(wanted), name


def test_toxicity_on_held_out_and_odd_texts(spark):
    dice, words = random.Random(7), [f"w{i}" for i in range(300)]

    def talk(bad, size):  # "vile" and "rotten" stand for insults, made up for the test
        text = dice.choices(words, k=size)
        for _ in range(bad):
            text[dice.randrange(size)] = dice.choice(["vile", "rotten"])
        return " ".join(text)

    rows = [(i, talk(2 * (i % 4 == 0), dice.choice([20, 90, 300])), int(i % 4 == 0), "x") for i in range(400)]
    schema = "doc_id bigint, text string, label int, score string"
    documents = spark.createDataFrame(rows, schema)
    network = toxicity.train_on(documents, documents)
    fresh = [(i, talk(i % 2, 200), i % 2, "x") for i in range(60)] + [(100, None, 0, None), (101, "", 0, None), (102, "?!", 0, None), (None, talk(0, 9000) + " vile rotten", 1, None)]
    found = {r.doc_id: r.score for r in toxicity.toxicity_of(spark.createDataFrame(fresh, schema), network).collect()}
    assert np.mean([(found[key] >= 0.3) == label for key, _, label, _ in fresh]) > 0.95
    assert all(0 <= x <= 1 for x in found.values())
    assert toxicity.toxicity_of(documents.limit(0), toxicity.train_on(documents, documents.limit(0))).count() == 0
