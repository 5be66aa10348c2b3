from adlytics.llm.paragraphs import repeated_paragraphs, without_repeated_paragraphs

SCHEMA = "doc_id bigint, text string, part string"


def line(name, size=60):
    return " ".join(f"{name}{i}" for i in range(size))


def test_repeated_and_similar_paragraphs_are_found(spark):
    near = line("a").replace("a30", "changed")
    rows = [
        (1, f"own one\n{line('a')}\n{line('b')}", "x"), (2, f"{line('c')}\r\n{near}\n", "x"), (3, f"\n\n{line('A')}", "x"),
        (4, line("d"), "x"), (5, None, "x"), (6, "", "x"), (7, line("e", 10), "x"), (8, line("e", 10), "x"), (None, line("d"), "x"), (4, line("d"), "y"),
        (9, f"{line('f')}\n{line('f')}", "x"),
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.part): (r.kept_doc_id, r.kept_part, r.removed) for r in repeated_paragraphs(documents).collect()}
    assert found == {
        (1, 1): (1, 1, False), (2, 1): (1, 1, True), (3, 2): (1, 1, True), (9, 0): (9, 0, False), (9, 1): (9, 0, True),
    }
    left = without_repeated_paragraphs(documents)
    assert left.columns == documents.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[2] == f"{line('c')}\r\n" and texts[3] == "\n" and texts[9] == line("f") and texts[5] is None and texts[1] == rows[0][1]


def test_passages_inside_and_across_lines_are_found(spark):
    shared = line("s", 50).split()
    wrapped = "\n".join(" ".join(shared[i : i + 10]) for i in range(0, 50, 10))
    rows = [(1, f"{line('a', 90)} {' '.join(shared)} {line('b', 90)}", "x"), (2, f"{line('c')}\n{wrapped}\n{line('d')} \n", "x"), (3, f"{line('e', 200)} {' '.join(shared)}", "x")]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = repeated_paragraphs(documents).collect()
    assert {(r.doc_id, r.kept_doc_id, r.removed) for r in found} == {(1, 1, False), (2, 1, True), (3, 1, True)}
    texts = {r[0]: r[1].split() for r in rows}
    for r in found:
        assert r.n_words >= 25 and texts[r.doc_id][r.word :][: r.n_words] == texts[r.kept_doc_id][r.kept_word :][: r.n_words]
    left = {r.doc_id: r.text for r in without_repeated_paragraphs(documents).collect()}
    assert left[1] == rows[0][1] and left[2].startswith(line("c") + "\n") and left[2].endswith(f"\n{line('d')} \n")
    for key in (2, 3):
        rest = [x for x in left[key].split() if x in shared]
        assert len(rest) <= 22 and set(texts[key]) - set(shared) <= set(left[key].split())


def test_empty_table(spark):
    assert repeated_paragraphs(spark.createDataFrame([], SCHEMA)).count() == 0
