import random
import re

from adlytics.llm.line_quality import quality_report, with_quality_rules

SCHEMA = "doc_id bigint, text string, source string, host string"
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def figures(text):
    """The rules restated for one text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_figures_match_the_rules(spark):
    dice = random.Random(5)
    texts = [None, "", " \n\t", "a b a b a b", "one two # é* <b>", "x\r\nx\r\n x\n\n\n"]
    texts += ["".join(dice.choice(["a", "b ", "é\n", "# ", "c\t", "dd "]) for _ in range(dice.choice([20, 300]))) for _ in range(40)]
    rows = [(i, t, None, "h") for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r[x] for x in FIGURES) for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: figures(t) for i, t, _, _ in rows}


def test_lines_of_many_documents_go_and_depleted_documents_too(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, f"{menu}\n{own(i, 80)}", "site", "x") for i in range(12)]
    rows += [(100, f"{own(100, 20)}\n{menu}", "site", "x"), (101, f"{menu}\n{own(101, 20)}", "other", "x")]
    rows += [(200 + i, own(200, 70), "copies", "x") for i in range(30)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in with_quality_rules(documents).collect()}
    assert set(kept) == {r[0] for r in rows} - {100}
    assert kept[3] == own(3, 80) and kept[101] == rows[13][1]
    assert with_quality_rules(documents).columns == documents.columns
    assert quality_report(documents.limit(0)).count() == 0


def test_a_line_of_many_documents_goes_from_a_large_host_too(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, f"{own(i)}\nAll rights reserved" if i < 11 else own(i), "site", "x") for i in range(400)]
    rows += [(1000 + i, f"{own(1000 + i)}\nAll rights reserved", "other", "x") for i in range(10)]
    kept = {r.doc_id: r.text for r in with_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: own(i) if i < 400 else text for i, text, _, _ in rows}


def test_one_of_many_versions_of_an_article_stays(spark):
    # made up: twelve versions, each with one line of its own
    lines = [" ".join(f"l{i}x{k}" for k in range(12)) for i in range(20)]
    rows = [(i, "\n".join(lines[:i] + [f"version {i}"] + lines[i + 1 :]), "site", "x") for i in range(12)]
    kept = with_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in kept] == [0]
    assert set(lines[12:]) <= set(kept[0].text.split("\n"))
