"""Numbers of tokens, for texts of any length.

A long text is encoded in overlapping chunks, by many tasks at once. An encoder
never looks across the boundary between two words, as its own splitting defines
them. So where two neighbouring chunks both have a word boundary in their overlap,
all tokens before it are right in the first chunk and all after it in the second:
there they are spliced. If they share none, the overlap is widened, in the end to
the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlytics.llm.byte_tokens import byte_encoding, encode
from adlytics.llm.staging import Staged

#: Characters by which neighbouring chunks are apart, and that they share at first.
STEP, OVERLAP = 50_000, 500
#: By how much an overlap grows that has no common boundary.
WIDER = 16

CUTS = "array<struct<at: bigint, before: bigint>>"


class ByteLevel:
    """Files of the tokenizers library with plain byte-level BPE."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.library, self.encoding = Tokenizer.from_file(path), byte_encoding(path)
        # the splitting looks two characters ahead, and special tokens are found first
        self.ahead = max([2, *(len(x.content) for x in self.library.get_added_tokens_decoder().values())])

    def count(self, text: str) -> int:
        return len(encode(self.encoding, text))

    def cuts(self, chunk: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Characters and tokens before each word boundary that no further text
        can move, and the number of all tokens."""
        encoded = self.library.encode(chunk, add_special_tokens=False)
        words, ends = np.array(encoded.word_ids), np.array(encoded.offsets)[:, 1]
        last = np.flatnonzero(words[1:] != words[:-1])
        last = last[ends[last] + self.ahead <= len(chunk)]
        return ends[last], last + 1, len(words)


class Pieces:
    """Files of sentencepiece in which no piece goes on after a word's end."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        if any(re.search("[^▁]▁", self.library.id_to_piece(i)) for i in range(len(self.library))):
            raise ValueError(f"{path} has pieces that hold parts of two words")

    def count(self, text: str) -> int:
        return len(self.library.encode(text, num_threads=1))

    def cuts(self, chunk: str) -> tuple[np.ndarray, np.ndarray, int]:
        begins = np.array([x.begin for x in self.library.encode(chunk, return_type="proto", num_threads=1).pieces])
        places = np.array([x.start() for x in re.finditer(r"(?<=[^\s▁]) ", chunk)], np.int64)
        size = np.array([len(x.encode()) for x in chunk]) if not chunk.isascii() else np.ones(len(chunk), np.int64)
        return places, np.searchsorted(begins, np.concatenate([[0], np.cumsum(size)])[places]), len(begins)


@cache
def counter(path: str) -> ByteLevel | Pieces:
    """``.json`` files are read by tokenizers, all others by sentencepiece."""
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)


def token_counts(documents: DataFrame, tokenizer_file: str, step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (in UTF-8) and ``n_tokens`` of each row of ``documents``.

    Tokens are those of the file's own library, without added ones. A null text is
    an empty one, which has none. Rows that repeat a doc_id are counted each on
    their own; a null doc_id is one like any other.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.where(F.length("text") <= step).mapInArrow(_whole(tokenizer_file), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    staged = Staged(documents.sparkSession, "token-counts")
    long = texts.where(F.length("text") > step).withColumn("version", F.xxhash64("text"))
    rest = long
    while True:
        spliced = staged.keep(_spliced(rest, tokenizer_file, max(step, overlap), overlap))
        counted = counted.union(spliced.where("n_tokens is not null").select("doc_id", "n_bytes", "n_tokens"))
        open_ends = spliced.where("n_tokens is null").select(F.col("doc_id").alias("key"), F.col("version").alias("text_version")).distinct()
        if open_ends.isEmpty():
            return counted
        rest = long.join(open_ends, long["doc_id"].eqNullSafe(open_ends["key"]) & (long["version"] == open_ends["text_version"]), "left_semi")
        overlap *= WIDER


def _spliced(texts: DataFrame, tokenizer_file: str, step: int, overlap: int) -> DataFrame:
    """``doc_id``, ``version``, ``n_bytes`` and ``n_tokens`` of each text; the last
    is null if two of its chunks have no boundary in common."""
    chunks = texts.mapInArrow(_chunks(step, overlap), "doc_id bigint, version bigint, start bigint, last boolean, chunk string")
    schema = f"doc_id bigint, version bigint, start bigint, last boolean, n_bytes bigint, n_tokens bigint, head {CUTS}, tail {CUTS}"
    encoded = chunks.repartition("doc_id", "version", "start").mapInArrow(_cut(tokenizer_file, step, overlap), schema)
    # rows that repeat a text have equal chunks
    text, copies = ["doc_id", "version"], F.count("*").alias("copies")
    encoded = encoded.groupBy(*text, "start").agg(F.first(F.struct("last", "n_bytes", "n_tokens", "head", "tail")).alias("x"), copies).select(*text, "start", "copies", "x.*")
    following = F.lead("head").over(Window.partitionBy(*text).orderBy("start"))
    seams = encoded.withColumn("following", following)
    seams = seams.withColumn("left", F.expr("try_element_at(filter(tail, x -> exists(following, y -> y.at = x.at)), 1)"))
    seams = seams.withColumn("right", F.expr("try_element_at(filter(following, y -> y.at = left.at), 1)"))
    tokens = F.when(F.col("last"), F.col("n_tokens")).otherwise(F.col("left.before") - F.col("right.before"))
    found = seams.withColumn("own", tokens).groupBy(*text).agg(
        F.sum("n_bytes").alias("n_bytes"), F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"), F.max("copies").alias("copies")
    )
    return found.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(*text, "n_bytes", "n_tokens")


def _whole(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file).count
        for batch in batches:
            texts = batch["text"]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([x.as_buffer().size if x.as_py() else 0 for x in texts], pa.int64()),
                "n_tokens": pa.array([count(x.as_py()) for x in texts], pa.int64()),
            })

    return run


def _chunks(step: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, version, text in zip(*(batch[x] for x in ("doc_id", "version", "text")), strict=True):
                text = text.as_py()
                for start in range(0, max(len(text) - overlap, 1), step):
                    last = start + step + overlap >= len(text)
                    yield pa.record_batch({
                        "doc_id": pa.array([key.as_py()], pa.int64()), "version": pa.array([version.as_py()], pa.int64()),
                        "start": pa.array([start], pa.int64()), "last": pa.array([last]), "chunk": pa.array([text[start : start + step + overlap]]),
                    })

    return run


def _cut(tokenizer_file: str, step: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    cuts = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = counter(tokenizer_file)
        for batch in batches:
            rows = []
            for start, last, chunk in zip(*(batch[x].to_pylist() for x in ("start", "last", "chunk")), strict=True):
                at, before, total = encoder.cuts(chunk)
                pairs = [{"at": start + a, "before": b} for a, b in zip(at.tolist(), before.tolist(), strict=True) if a < overlap or a >= step]
                own = chunk if last else chunk[:step]
                rows.append((len(own.encode()), total, [x for x in pairs if start and x["at"] < start + overlap], [x for x in pairs if not last and x["at"] >= start + step]))
            sizes, totals, heads, tails = zip(*rows) if rows else [()] * 4
            yield pa.record_batch({
                **{x: batch[x] for x in ("doc_id", "version", "start", "last")}, "n_bytes": pa.array(sizes, pa.int64()),
                "n_tokens": pa.array(totals, pa.int64()), "head": pa.array(heads, cuts), "tail": pa.array(tails, cuts),
            })

    return run
