import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from adlytics.llm.staging import new_path
from adlytics.llm.token_files import read_token_files, token_index, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_ids_of_the_library_in_order(spark):
    dice, library = random.Random(8), Tokenizer.from_file(FILE)
    texts = [None, "", "a<|endoftext|> b", "x" * 3000, "  two \n\n lines\t", "中文 한국어 🙂 ​ \x00\x7f é Å"]
    texts += ["".join(dice.choices("the ing\n'sé1 中힣", k=dice.choice([3, 50, 500]))) for _ in range(60)]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    path = new_path(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5), FILE, path)
    start, wanted = 0, {}
    for key, text, _ in sorted(rows, key=lambda x: x[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        wanted[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_index(spark, path).collect()} == wanted
    assert read_token_files(spark, path).where("doc_id = 7").count() == 1


def test_null_and_repeated_ids_and_empty_table(spark):
    documents = spark.createDataFrame([(None, "a b"), (3, "c"), (3, "c"), (None, None)], "doc_id bigint, text string")
    path = new_path(spark, "tokens")
    write_token_files(documents, FILE, path)
    found = sorted((r.start, r.n_tokens, r.doc_id) for r in token_index(spark, path).collect())
    assert [x[0] for x in found] == [0, *np.cumsum([x[1] for x in found])[:-1]] and [x[2] for x in found] == [None, None, 3, 3]
    path = new_path(spark, "tokens")
    write_token_files(documents.limit(0), FILE, path)
    assert token_index(spark, path).count() == 0
