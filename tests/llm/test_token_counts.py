import os
import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlytics.llm.token_counts import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def invented_texts():
    dice = random.Random(3)
    pools = [["word ", "the ", "it's ", "\n", "   ", "12", "<|endoftext|>", "<|endo"], list("ab  \n'sl"), list("é中文，🙂 ​▁ ")]
    texts = ["".join(dice.choices(pool, k=size)) for pool in pools for size in (1, 30, 120, 400) for _ in range(6)]
    return [*texts, None, "", " ", "x" * 700, " " * 300, "中" * 300, "<|endoftext|>" * 40]


tokenizer = cache(Tokenizer.from_file)


def library_count(file, text):
    if file == BYTES:
        return len(tokenizer(file).encode(text, add_special_tokens=False).ids)
    return len(SentencePieceProcessor(model_file=file).encode(text))


@pytest.mark.parametrize("file", [BYTES, PIECES])
def test_spliced_counts_match_the_library(spark, file):
    texts = invented_texts()
    rows = spark.createDataFrame([(i, x, "extra") for i, x in enumerate(texts)], "doc_id bigint, text string, version string").repartition(3)
    # chunks this short often share no boundary at first
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(rows, file, step=40, overlap=8).collect()}
    assert found == {i: (len((x or "").encode()), library_count(file, x or "")) for i, x in enumerate(texts)}


def test_repeated_rows_and_missing_ids(spark):
    long = "two words " * 50
    rows = spark.createDataFrame([(None, long), (1, long), (1, long), (1, "a"), (1, "a")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts(rows, BYTES, step=100, overlap=20).collect())
    assert found == [(0, 101), (1, 1), (1, 1), (1, 101), (1, 101)]
    assert token_counts(rows.limit(0), BYTES).count() == 0
