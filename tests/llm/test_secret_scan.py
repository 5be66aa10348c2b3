import hashlib

from adlytics.llm.secret_scan import secret_report, without_secrets

SCHEMA = "doc_id bigint, text string, secrets string, _note string"


def key(i):
    """Random-looking keys, made up for the test."""
    return "AKIA" + hashlib.sha256(str(i).encode()).hexdigest()[:16].upper()


def documents(spark):
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"Set token = \"{token(i)}\" and {key(i)} here", "s", "x") for i in range(40)]
    rows += [(100 + i, f"Extraordinarily{'aeiou'[i % 5]}ness and internationalisation of src/main/java/model{i}.html", "n", "x") for i in range(40)]
    rows += [(200, f"{key(1)}\t{key(1)}-{key(2)} commit: {token(3)}", "s", "x"), (201, None, None, None), (202, "", "n", "x"), (None, f"key={key(5)}", "s", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_secrets_are_masked_and_words_stay(spark):
    table = documents(spark)
    before = {r.doc_id: r for r in table.collect()}
    after = {r.doc_id: r for r in without_secrets(table).collect()}
    assert all(after[i].text == 'Set token = "[SECRET]" and [SECRET] here' for i in range(40))
    assert all(after[i].text == before[i].text for i in (*range(100, 140), 201, 202))
    assert "AKIA" not in after[200].text and after[None].text.endswith("[SECRET]")
    assert without_secrets(table).columns == table.columns
    found = {r.doc_id: r for r in secret_report(table).collect()}
    assert len(found) == len(before) and found[3].n_secrets == 2 and found[110].n_secrets == 0
    place = found[3].secrets[1]
    assert before[3].text[place.place - 1 :][: place.length] == key(3)


def test_each_place_of_a_repeated_secret_is_reported(spark):
    text = f"é {key(1)}  {key(2)}\n\t({key(1)}) x{key(1)}x {key(1)}"
    table = documents(spark).union(spark.createDataFrame([(300, text, "s", "x")], SCHEMA))
    found = secret_report(table).where("doc_id = 300").first()
    places = [(x.place - 1, x.length) for x in found.secrets]
    alone = [i for i in range(len(text)) if text[i : i + 20] in (key(1), key(2)) and text[i - 1] != "x"]
    assert len(alone) == 4 and set(alone) <= {i for i, _ in places} and len(set(places)) == found.n_secrets


def test_one_kind_of_finding_and_no_rows(spark):
    table = documents(spark)
    assert secret_report(table.where("doc_id between 100 and 139")).where("n_secrets > 0").count() == 0
    assert secret_report(table.limit(0)).count() == 0
