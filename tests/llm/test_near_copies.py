import random

import corpus_pipeline
from adlytics.llm.near_copies import banding, near_copies, without_near_copies

SCHEMA = "doc_id bigint, text string, n_shingles string"


def shingle_set(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_reachable(rows, percent):
    """Brute force over all pairs."""
    sets = {key: shingle_set(text) for key, text in rows}
    reach = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and sets[a] and 100 * both >= percent * either and reach[a] != reach[b]:
                low, high = sorted((reach[a], reach[b]))
                reach = {k: low if v == high else v for k, v in reach.items()}
    return {key: (len(sets[key]), reach[key]) for key in sets}


def invented_texts():
    """Invented texts: copies with more and more changed words."""
    dice, rows = random.Random(3), []
    words = [f"w{i}" for i in range(400)]
    for group in range(12):
        base = dice.choices(words, k=dice.choice([4, 30, 90, 200]))
        for copy in range(8):
            changed = list(base)
            for _ in range(copy // 2):
                changed[dice.randrange(len(changed))] = dice.choice(words)
            rows.append((group * 100 - copy, " ".join(changed)))
    return rows


def test_components_match_brute_force(spark):
    rows = invented_texts() + [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "one"), (5004, "ONE"), (5005, "É one"), (5006, "é one")]
    found = near_copies(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_reachable(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("adlytics.llm.similar_texts.BLOCK_TEXTS", 5)
    rows = invented_texts()
    found = near_copies(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_reachable(rows, 85)


def test_removal_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (None, text, "c"), (None, text, "c"), (9, None, None)]
    kept = without_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_shingles"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 9]


def test_the_corpus_keeps_one_of_copies_that_are_four_fifths_alike(spark):
    assert banding(85) == (28, 7)
    bands, rows = banding(80)
    assert (1 - 0.8**rows) ** bands <= 1 / 50_000
    text = [f"w{i}" for i in range(100)]
    near = ["x" if i in (30, 60) else w for i, w in enumerate(text)]
    documents = spark.createDataFrame([(1, " ".join(text), "a"), (2, " ".join(near), "b")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, documents, "").collect()] == [1]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
