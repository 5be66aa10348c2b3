import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlytics.llm.fragment_bpe import encoder, with_token_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def invented_texts():
    dice = random.Random(4)
    pools = ["abcdeéèßñüÄ ", "".join(map(chr, range(256))), "aÅﬁİΣσς中文字ไทย🙂👍🏽 ́​　", "thequickon ing'sd1290<|>"]
    texts = ["".join(dice.choices(pool, k=dice.choice([1, 8, 200]))) for pool in pools for _ in range(60)]
    return texts + ["", " ", "a<|endoftext|>B <|startoftext|>", "<|endoftext|", "x" * 5000, "it's they'LL 'S", "\r\n\x1c\x1f\x85\xa0z"]


def test_ids_and_decoded_text_match_the_library(library):
    own = encoder(FILE)
    for text in invented_texts():
        wanted = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text
        assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_columns_and_nulls(spark):
    rows = [(None, None, "a"), (1, "Two words", "b"), (1, "Two words", "b")]
    found = with_token_ids(spark.createDataFrame(rows, "doc_id bigint, text string, ids string"), FILE, decoded=True)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in found.collect()) == [(0, 0, "")] + [(1, 8, "two</w> words</w>")] * 2
    assert with_token_ids(found.limit(0), FILE).count() == 0
