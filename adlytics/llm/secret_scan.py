"""Credentials in documents: a wide pattern, and a random forest that removes its
false alarms, all in Spark SQL and Spark ML."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.staging import free_name

#: Anything that could be a key or token.
CANDIDATE = r"[A-Za-z0-9_+/=\\-]{16,}"

#: Formats that only an issuer's keys have: of cloud, code and chat services.
ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})$"
CREDENTIAL = r"(?i)(key|token|secret|passw|auth|credential|bearer|private)"
DIGEST = r"(?i)(sha[0-9]*|md5|commit|checksum|digest|uuid|integrity|etag)"
#: Words that make up identifiers, file names and placeholders.
DICTIONARY = (
    "about admin after application archive article asset before blog build category class client code comment common component config content "
    "core data default demo design detail document download error event example feature file filter form function global group handler home "
    "image index info input item java json language layout library link list local login main manager media message method model module name "
    "network news number object option output package page param path player plugin post product profile project property public query release "
    "report request resource response result sample script search section server service session setting source state static status string "
    "style system table template test text theme time title type update upload user util value version video view widget window world"
).split()

FEATURES = {
    "length": "length(x.value)",
    # classes that follow one another: lower and upper case, digits, signs
    "transitions": "length(regexp_replace(regexp_replace(regexp_replace(x.value, '[a-z]+', 'a'), '[A-Z]+', 'A'), '[0-9]+', '0')) / length(x.value)",
    # a consonant after a vowel, as words have them
    "syllables": "regexp_count(x.value, '(?i)[aeiou][b-df-hj-np-tv-z]') / length(x.value)",
    "digits": "regexp_count(x.value, '[0-9]') / length(x.value)",
    "capitals": "regexp_count(x.value, '[A-Z]') / length(x.value)",
    "dictionary": f"1 - length(regexp_replace(x.value, '(?i)({'|'.join(DICTIONARY)})', '')) / length(x.value)",
    "path": "regexp_count(x.value, '/')",
    "address": "if(x.word rlike '://|^[./~]|[.][a-z]{2,4}$', 1, 0)",
    "credential_before": f"if(x.before rlike '{CREDENTIAL}', 1, 0)",
    "assigned": "if(x.before rlike '[=:][^A-Za-z0-9]*$', 1, 0)",
    "digest_before": f"if(x.before rlike '{DIGEST}', 1, 0)",
    "digest_after": f"if(x.after rlike '{DIGEST}', 1, 0)",
}

#: Bound of the findings that the forest is trained on, for each label.
FINDINGS_PER_LABEL = 5000
TREES, DEPTH = 20, 5
MASK = "[SECRET]"


def _with_candidates(documents: DataFrame, name: str) -> DataFrame:
    """Adds an array of all candidates with their ``word``, the words ``before``
    and ``after`` it, and the features."""
    split, words = "split(coalesce(text, ''), '[ \\\\t-\\\\r]+')", free_name(documents, "_words")
    places = f"filter(transform({words}, (w, i) -> if(length(w) >= 16 and w rlike '{CANDIDATE}', i, -1)), i -> i >= 0)"
    near = (
        f"flatten(transform({places}, i -> transform(regexp_extract_all({words}[i], '{CANDIDATE}', 0), v -> named_struct('value', v, 'word', {words}[i], "
        f"'before', concat_ws(' ', get({words}, i - 2), get({words}, i - 1), substring_index({words}[i], v, 1)), "
        f"'after', concat_ws(' ', get({words}, i + 1), get({words}, i + 2))))))"
    )
    features = ", ".join(f"'{k}', cast({v} as double)" for k, v in FEATURES.items())
    described = f"transform({near}, x -> named_struct('value', x.value, 'before', x.before, {features}))"
    return documents.withColumn(words, F.expr(split)).withColumn(name, F.expr(described)).drop(words)


def known_findings(documents: DataFrame) -> DataFrame:
    """Candidates whose nature their form or place gives away, with ``label``.

    Secrets (1) have an issuer's format, or digits and are assigned to something
    named like a credential. Others (0) have no digit and the capitals of a word,
    or are paths or digests named as such. The rest has no label and is left out.
    """
    found = _with_candidates(documents.select("text"), "found").select(F.explode("found").alias("x")).select("x.*")
    label = (
        F.when(F.col("value").rlike(ISSUED), 1)
        .when((F.col("digest_before") == 1) | (F.col("address") == 1), 0)
        .when((F.col("credential_before") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0), 1)
        .when(F.col("value").rlike("^[A-Za-z]?[a-z_/=-]+$"), 0)
    )
    return found.withColumn("label", label).where("label is not null")


def forest_sql(findings: DataFrame, found: str = "x") -> str:
    """Trains on ``findings`` (the features and ``label``) and returns SQL for the
    probability that the candidate ``found`` is a secret.

    If all findings have one label, that is everyone's probability; without any
    it is 0.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("value", "before"))
    chosen = findings.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FINDINGS_PER_LABEL)
    chosen = chosen.select("label", *FEATURES).cache()
    labels = [r.label for r in chosen.select("label").distinct().collect()]
    if len(labels) < 2:
        chosen.unpersist()
        return str(float(sum(labels)))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen)
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    chosen.unpersist()
    trees = [_tree_sql(tree._java_obj.rootNode(), found) for tree in model.trees]
    return f"(({' + '.join(trees)}) / {len(trees)})"


def _tree_sql(node, found: str) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        other, secret = node.impurityStats().stats()
        return f"{secret / (other + secret)!r}D"
    name, split = list(FEATURES)[node.split().featureIndex()], node.split().threshold()
    return f"if({found}.{name} <= {split!r}D, {_tree_sql(node.leftChild(), found)}, {_tree_sql(node.rightChild(), found)})"


def _scored(documents: DataFrame, name: str) -> DataFrame:
    score = forest_sql(known_findings(documents))
    return _with_candidates(documents, name).withColumn(name, F.expr(f"transform({name}, x -> named_struct('value', x.value, 'score', {score}))"))


def secret_report(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_candidates``, ``n_secrets`` and
    ``secrets``: ``place`` in the text (from 1), ``length`` and ``score`` of each.

    The forest learns from those candidates in the same documents that
    ``known_findings`` can label. Null texts have no candidates.
    """
    # a candidate begins where the text between it and the one before ends
    gaps = f"split(coalesce(text, ''), '{CANDIDATE}', -1)"
    placed = (
        f"aggregate(zip_with(_found, {gaps}, (x, gap) -> named_struct('value', x.value, 'score', x.score, 'gap', length(gap))), "
        "named_struct('next', 1, 'secrets', cast(array() as array<struct<place: int, length: int, score: double>>)), "
        "(done, x) -> named_struct('next', done.next + x.gap + length(x.value), 'secrets', "
        f"if(x.score >= {threshold}, concat(done.secrets, array(named_struct('place', done.next + x.gap, 'length', length(x.value), 'score', x.score))), done.secrets)), "
        "done -> done.secrets)"
    )
    rows = _scored(documents.select("doc_id", "text"), "_found").withColumn("n_candidates", F.size("_found").cast("bigint"))
    rows = rows.withColumn("secrets", F.expr(placed)).withColumn("n_secrets", F.size("secrets").cast("bigint"))
    return rows.select("doc_id", "n_candidates", "n_secrets", "secrets")


def without_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All documents with all columns; each secret in ``text`` reads ``[SECRET]``."""
    found = free_name(documents, "_found")
    rows = _scored(documents, found)
    # longer ones first: a secret may be part of another
    values = f"array_sort(transform(filter({found}, x -> x.score >= {threshold}), x -> x.value), (a, b) -> length(b) - length(a))"
    masked = F.expr(f"aggregate({values}, text, (rest, value) -> replace(rest, value, '{MASK}'))")
    return rows.withColumn("text", masked).select(*documents.columns)
