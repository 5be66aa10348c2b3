"""Columns that happen to be named like internal ones come back unchanged."""

import pytest

from adlytics.llm.contamination import without_contaminated, without_contaminated_spans
from adlytics.llm.line_quality import with_quality_rules
from adlytics.llm.paragraphs import without_repeated_paragraphs
from adlytics.llm.secret_scan import without_secrets

NAMES = ["_words", "_found", "_removed", "_hit", "_id", "_version", "_host", "_removed_words", "_removed_parts", "words", "version", "found"]
ITEM = "ten words that stand in a benchmark and in a document"


@pytest.mark.parametrize("filtered", [
    without_secrets, with_quality_rules, without_repeated_paragraphs,
    lambda x: without_contaminated_spans(x, x.sparkSession.createDataFrame([("a", ITEM)], "item_id string, text string")),
    lambda x: without_contaminated(x, x.sparkSession.createDataFrame([("a", "not there")], "item_id string, text string")),
])
def test_columns_survive(spark, filtered):
    # a made-up key, a benchmark passage and enough different words
    text = f"{' '.join(f'word{i}' for i in range(80))} {ITEM} api_key = 9f8e7d6c5b4a39281706"
    rows = [(i, f"{text} {i}", "host", *(f"{name}{i}" for name in NAMES)) for i in range(3)]
    schema = "doc_id bigint, text string, source string, " + ", ".join(f"{x} string" for x in NAMES)
    found = filtered(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "text", "source", *NAMES]
    assert {r.doc_id: tuple(r)[3:] for r in found.collect()}.items() <= {r[0]: r[3:] for r in rows}.items()
