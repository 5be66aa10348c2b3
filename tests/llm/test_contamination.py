import hashlib
import random
import re

from adlytics.llm import contamination
from adlytics.llm.contamination import contamination_report, without_contaminated, without_contaminated_spans

DOCUMENTS = "doc_id bigint, text string, item_id string"
ITEMS = "item_id bigint, text string, doc_id string"


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    found, hit, ids = words_of(text), set(), set()
    for key, item in items:
        words = words_of(item)
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if words else []:
            for i in range(len(found) - size + 1):
                if found[i : i + size] == words[k : k + size]:
                    hit.update(range(i, i + size))
                    ids.add(str(key))
    return len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def cases():
    dice = random.Random(2)
    draw = lambda n: dice.choices(["a", "b", "É", "ö9"], k=n)
    items = [(i, " ".join(draw(dice.choice([3, 9, 10, 11, 12])))) for i in range(14)] + [(70, None), (71, "?!"), (3, "Zz Zz")]
    texts = [None, "", "...", "zz,ZZ", "é"] + ["-".join(draw(n)).upper() for n in (2, 9, 10, 40, 400)]
    texts += [" ".join(draw(20)) + f" ({items[1][1].upper()})\n" + " ".join(draw(5))]
    return [(i, t, "x") for i, t in enumerate(texts)], [(*x, "y") for x in items]


def test_report_matches_brute_force(spark, monkeypatch):
    rows, items = cases()
    documents, benchmark = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    wanted = {i: expected(t, [x[:2] for x in items]) for i, t, _ in rows}
    for most in (contamination.BROADCAST_WINDOWS, 0):
        monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", most)
        assert {r[0]: tuple(r[1:]) for r in contamination_report(documents, benchmark).collect()} == wanted


def test_removal_of_documents_and_of_spans(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, f"Before it, {passage}! After.", "a"), (1, "clean", "b"), (None, passage, "c"), (None, None, "d"), (2, "clean", "e")]
    documents, benchmark = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([(5, passage, "z")], ITEMS)
    assert sorted(r.item_id for r in without_contaminated(documents, benchmark).collect()) == ["b", "d", "e"]
    spans = {r.item_id: r.text for r in without_contaminated_spans(documents, benchmark).collect()}
    assert spans == {"a": "Before it, After.", "b": "clean", "c": "", "d": None, "e": "clean"}
    assert without_contaminated(documents, benchmark.limit(0)).count() == 5
    assert contamination_report(documents.limit(0), benchmark).count() == 0
