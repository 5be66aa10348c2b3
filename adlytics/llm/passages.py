"""Passages that stand word for word in several places, wherever their lines break."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm import hashing
from adlytics.llm.staging import Staged

BASE = 0xD1342543DE82EF95


def repeated_passages(texts: DataFrame, taken: DataFrame, min_words: int) -> DataFrame:
    """Runs of words that an earlier place has too, by doc_id and then by word.

    Of all windows of ``min_words`` words, the text itself marks some: the one with
    the smallest hash among any ``min_words // 2`` neighbours. So equal runs have
    equal marks, every run of ``min_words + min_words // 2 - 1`` words has one, and
    fewer than ``min_words // 2`` words at either end of a run lie outside its marks.

    ``taken`` has the stretches (``doc_id``, ``word``, ``n_words``) that are removed
    anyway: no passage touches them, so none is kept there only to be lost.

    Returns ``doc_id``, ``part`` (the line it begins in), ``word`` (its first word,
    from 0), ``n_words``, and the same place of the copy that stays: ``kept_doc_id``,
    ``kept_part`` and ``kept_word``.
    """
    staged = Staged(texts.sparkSession, "passages")
    marks = texts.mapInArrow(_marks(min_words), "key bigint, doc_id bigint, word int, part int")
    # stored, so that the joins can split a passage that very many documents have
    common = staged.keep(marks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    shared = marks.join(common.hint("merge"), "key")
    gone = taken.groupBy("doc_id").agg(F.collect_list(F.struct("word", "n_words")).alias("gone"))
    touched = F.expr(f"exists(gone, x -> x.word < word + {min_words} and word < x.word + x.n_words)")
    shared = staged.keep(shared.join(gone.hint("merge"), "doc_id", "left").where(~F.coalesce(touched, F.lit(False))).drop("gone"))
    first = staged.keep(shared.groupBy("key").agg(F.min(F.struct("doc_id", "word", "part")).alias("kept")))
    copies = shared.join(first.hint("merge"), "key").select(
        "doc_id", "word", "part", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.word").alias("kept_word"), F.col("kept.part").alias("kept_part")
    )
    # a window that overlaps its own first place is not another place
    copies = copies.where(f"doc_id != kept_doc_id or word >= kept_word + {min_words}").withColumn("shift", F.expr("word - kept_word"))
    side = Window.partitionBy("doc_id", "kept_doc_id", "shift").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(side) + min_words, F.lit(True)).cast("int")
    runs = copies.withColumn("begins", begins).withColumn("run", F.sum("begins").over(side))
    begin = F.min(F.struct("word", "part", "kept_word", "kept_part")).alias("x")
    runs = runs.groupBy("doc_id", "kept_doc_id", "shift", "run").agg(begin, (F.max("word") + min_words - F.min("word")).alias("n_words"))
    return runs.select("doc_id", "x.part", "x.word", "n_words", "kept_doc_id", "x.kept_part", "x.kept_word")


def _marks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                found = hashing.words(part["text"])
                at, keys = marked_windows(found, size)
                row = np.searchsorted(found.first, at, "right") - 1
                breaks = np.flatnonzero(found.data == 10)
                line = np.searchsorted(breaks, found.begin[at]) - np.searchsorted(breaks, hashing.text_bytes(part["text"])[1][row])
                yield pa.record_batch({
                    "key": pa.array(keys.view(np.int64)), "doc_id": part["doc_id"].take(pa.array(row)),
                    "word": pa.array(at - found.first[row], pa.int32()), "part": pa.array(line, pa.int32()),
                })

    return run


def marked_windows(found: hashing.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words and the hashes of the windows that the texts mark."""
    count = len(found.hash) - size + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = (np.cumprod(np.full(len(found.hash), x, np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hash * up)])
    keys = hashing.mix((sums[size:] - sums[:-size]) * down[:count])
    inside = np.arange(count) + size <= np.repeat(found.first[1:], np.diff(found.first))[:count]
    # windows across two texts never win, and keep the neighbours of one text apart from the next one's
    most, near = np.uint64(2**64 - 1), max(size // 2, 1)
    keys = np.where(inside, keys, most)
    edge = np.full(near - 1, most)
    least = _rolling(np.concatenate([edge, keys, edge]), near, np.minimum)
    at = np.flatnonzero(inside & (_rolling(least, near, np.maximum) == keys))
    return at, keys[at]


def _rolling(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values
