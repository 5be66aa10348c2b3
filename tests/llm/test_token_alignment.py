import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlytics.llm import token_alignment as subject
from adlytics.llm.byte_tokens import byte_names

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def invented_texts():
    dice = random.Random(5)
    pools = [["word", " the", " it's", "\n", "   ", "12", "<|endoftext|>", "</s>", ", "], list("ab  \n'sl\t\x1c\x85"), list("é中文，🙂 ​ñ \xa0ẞ")]
    texts = ["".join(dice.choices(pool, k=size)) for pool in pools for size in (1, 5, 40, 300) for _ in range(8)]
    return [*texts, None, "", " ", "\n", "a▁b", "▁", "a ▁ b", "the word the word", "x\0y", "trailing  ", "a\n\n  b"]


def expected(texts):
    """Aligns whole texts byte by byte."""
    one, other = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    values = {name: i for i, name in byte_names().items()}
    found = []
    for text in texts:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        a_values = [bytes(values[c] for c in one.id_to_token(x)) for x in a]
        b_values = [bytes([int(other.id_to_piece(x)[3:5], 16)]) if other.is_byte(x) else other.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(a_values) == b"".join(b_values) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        owner_a, owner_b = ([i for i, x in enumerate(v) for _ in x] for v in (a_values, b_values))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, own = [], ([], [])
        for k, pair in enumerate(zip(owner_a, owner_b)):
            after = (owner_a + [None])[k + 1], (owner_b + [None])[k + 1]
            for side, ids in enumerate((a, b)):
                if after[side] != pair[side]:
                    own[side].append(ids[pair[side]])
            if after[0] != pair[0] and after[1] != pair[1]:
                groups.append("|".join(",".join(map(str, x)) for x in own))
                own = ([], [])
        found.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    counts = Counter(pair for x in found for pair in x[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in found
    ]


def test_alignment_matches_whole_texts(spark):
    texts = invented_texts()
    texts += texts[:20]
    rows = spark.createDataFrame([(i, x, "extra") for i, x in enumerate(texts)], "doc_id bigint, text string, bundle string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in subject.token_alignment(rows, A, B).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr(subject, "REMEMBERED", 2)
    own = subject.Aligner(A, B)
    batch = pa.record_batch({"doc_id": pa.array([1, 2]), "text": ["some new words", "new words"]})
    first, again = ([x.to_pylist() for x in subject._bundle(own, batch)] for _ in range(2))
    for x in (first, again):
        for row in (r for rows in x for r in rows):
            row.pop("bundle")
    assert first == again


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "two words"), (1, "two words"), (1, "two words")], "doc_id bigint, text string")
    assert [(r.n_a, r.n_links, r.count_sum) for r in subject.token_alignment(rows, A, B).collect()] == [(2, 2, 6)] * 3
    assert subject.token_alignment(rows.limit(0), A, B).count() == 0
