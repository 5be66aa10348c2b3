"""Repeated and nearly repeated paragraphs across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import hashing
from adlytics.llm.components import connected_components
from adlytics.llm.passages import repeated_passages
from adlytics.llm.similar_texts import candidate_groups, verified_links
from adlytics.llm.staging import Staged, free_name

#: With 20 bands of 5 rows, a pair of similarity 0.8 shares none once in 3,000.
BANDS, ROWS = 20, 5

#: Paragraphs of fewer words are left alone: headings and short phrases repeat
#: in any text.
MIN_WORDS = 25


def repeated_paragraphs(documents: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Every paragraph that is, in nearly the same words, in another place too.

    A paragraph is a line of ``min_words`` words or more. Those with equal words
    are one; distinct ones that share a MinHash band are compared on their full
    sets of 5-word shingles and linked from a Jaccard similarity of ``percent``.
    Each component keeps its first paragraph, by doc_id and then by place.

    What then still stands word for word in several places, inside longer lines or
    across line breaks, is found by ``repeated_passages`` and has rows of its own:
    one for each copy, and one for the place that keeps it.

    Returns a row per such paragraph or passage: ``doc_id``, ``part`` (its line,
    from 0), ``word`` (its first word in the document, from 0), ``n_words``,
    ``component_id``, ``kept_doc_id``, ``kept_part`` and ``kept_word`` (the place
    that stays), ``removed`` and ``whole_line`` (false for passages). Null and empty texts have no paragraphs; rows
    without a doc_id are left out, and rows that repeat one with the same text
    are one document.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    staged, banded = Staged(spark, "paragraphs"), Staged(spark, "paragraph-bands")
    found = banded.keep(texts.mapInArrow(_marked(min_words), "doc_id bigint, part int, word int, n_words int, id bigint, bands array<bigint>"))
    places = staged.keep(found.drop("bands").distinct())
    groups = candidate_groups(found, banded)
    first = places.groupBy("id").agg(F.min(F.struct("doc_id", "part")).alias("place"), F.max("n_words").alias("n_shingles"))
    groups = Staged(spark, "paragraph-groups").keep(groups.join(first, "id").select("id", "component", "n_shingles", "place.*"))
    banded.drop_before(0)
    lines = texts.mapInArrow(_lines(min_words), "doc_id bigint, part int, text string")
    links = verified_links(groups, lines, ["doc_id", "part"], percent, None)
    joined = connected_components(links, Staged(spark, "paragraph-links"))
    placed = places.join(joined, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    kept = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "part", "word")).alias("kept"), F.count("*").alias("copies"))
    repeated = staged.keep(placed.join(kept.where("copies > 1"), "component_id").select(
        "doc_id", "part", "word", "n_words", "component_id", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.part").alias("kept_part"),
        F.col("kept.word").alias("kept_word"), (F.struct("doc_id", "part", "word") != F.col("kept")).alias("removed"), F.lit(True).alias("whole_line"),
    ))
    passages = staged.keep(repeated_passages(texts, repeated.where("removed").select("doc_id", "word", "n_words"), min_words))
    passages = passages.withColumn("component_id", F.xxhash64("kept_doc_id", "kept_word", "n_words")).withColumns({"removed": F.lit(True), "whole_line": F.lit(False)})
    stay = passages.select(
        F.col("kept_doc_id").alias("doc_id"), F.col("kept_part").alias("part"), F.col("kept_word").alias("word"), "n_words", "component_id",
        "kept_doc_id", "kept_part", "kept_word", F.lit(False).alias("removed"), "whole_line",
    ).distinct()
    return repeated.unionByName(passages).unionByName(stay)


def without_repeated_paragraphs(documents: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents with all columns; ``text`` lacks the removed paragraphs, and
    the words of removed passages, whose line breaks stay."""
    removed = repeated_paragraphs(documents, percent, min_words).where("removed")
    line = F.when(F.col("whole_line"), F.col("part"))
    passage = F.when(~F.col("whole_line"), F.struct("word", "n_words"))
    gone, blank = free_name(documents, "_removed_parts"), free_name(documents, "_removed_words")
    removed = removed.groupBy("doc_id").agg(F.collect_set(line).alias(gone), F.collect_set(passage).alias(blank))
    # each word with the white space before it, and what follows the last one
    words = "regexp_extract_all(text, '[ \\\\t-\\\\r]*[^ \\\\t-\\\\r]+', 0)"
    blanked = f"transform({words}, (w, i) -> if(exists({blank}, x -> i >= x.word and i < x.word + x.n_words), regexp_replace(w, '[^\\\\n]', ''), w))"
    rest = f"if(size({blank}) = 0, text, concat(array_join({blanked}, ''), substr(text, length(array_join({words}, '')) + 1)))"
    left = F.expr(f"array_join(filter(split({rest}, '\\n', -1), (line, i) -> not array_contains({gone}, i)), '\\n')")
    joined = documents.join(removed, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)).select(documents.columns)


def _long_lines(part: pa.RecordBatch, min_words: int):
    """The words of a slice, and of each line with enough of them: the row it is
    in, its number there, its first and its last word."""
    found = hashing.words(part["text"])
    _, starts = hashing.text_bytes(part["text"])
    begin = np.union1d(starts[:-1], np.flatnonzero(found.data == 10) + 1)
    begin = begin[begin < len(found.data)]
    row = np.searchsorted(starts, begin, "right") - 1
    number = np.arange(len(begin)) - np.searchsorted(begin, starts[row])
    first = np.searchsorted(found.begin, np.append(begin, len(found.data)))
    long = np.flatnonzero(np.diff(first) >= min_words)
    return found, row[long], number[long], first[long], first[long + 1]


def _marked(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                found, row, number, first, last = _long_lines(part, min_words)
                size = last - first
                starts = np.concatenate([[0], np.cumsum(size)])
                inside = np.arange(starts[-1]) - np.repeat(starts[:-1], size)
                own = found.hash[inside + np.repeat(first, size)]
                chosen = hashing.Words(found.data, first, last, own, starts)
                order = hashing.mix(own + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                key = hashing.mix(np.add.reduceat(order, starts[:-1]) if len(size) else order)
                bands = hashing.band_keys(hashing.minhashes(*hashing.shingles(chosen), BANDS * ROWS), BANDS, ROWS)
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(row)), "part": pa.array(number, pa.int32()),
                    "word": pa.array(first - found.first[row], pa.int32()), "n_words": pa.array(size, pa.int32()), "id": pa.array(key.view(np.int64)),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                })

    return run


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                found, row, number, first, last = _long_lines(part, min_words)
                text = [found.data[found.begin[a] : found.end[b - 1]].tobytes().decode() for a, b in zip(first, last, strict=True)]
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(row)), "part": pa.array(number, pa.int32()), "text": pa.array(text, pa.string()),
                })

    return run
