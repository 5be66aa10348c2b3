"""Near-duplicate documents by MinHash with sequential Bayesian verification."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import hashing
from adlytics.llm.components import connected_components
from adlytics.llm.similar_texts import candidate_groups, verified_links
from adlytics.llm.staging import Staged

#: How often a pair that is just similar enough may share no band.
BAND_MISS = 1 / 50_000
#: Bound of the minhash values per document.
MINHASHES = 256


def banding(percent: int) -> tuple[int, int]:
    """Bands, and rows in each, for pairs of a similarity of ``percent``: as many
    rows as ``MINHASHES`` allows, 28 bands of 7 for 85 and 36 of 6 for 80."""
    share, chosen = min(percent, 99) / 100, (MINHASHES, 1)
    for rows in range(1, 33):
        bands = ceil(log(BAND_MISS) / log(1 - share**rows))
        if bands * rows <= MINHASHES:
            chosen = bands, rows
    return chosen


def near_copies(documents: DataFrame, percent: int = 85, miss_probability: float = 1e-4) -> DataFrame:
    """Groups documents whose sets of 5-word shingles are similar.

    Returns one row per doc_id: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links of a Jaccard similarity of
    ``percent`` or more) and ``kept`` (whether it is that one). Words are split
    at ASCII white space and compared with A-Z in lower case; fewer than five
    words are one shingle.

    Documents with equal sets are one candidate. Candidates come from MinHash
    bands; pairs are then judged by batches of further signature values, dropped
    once the posterior probability of being similar is below
    ``miss_probability``, and confirmed on their full sets.

    Texts that are null or have no word are linked with nothing. Rows without a
    doc_id cannot be linked and are left out. Rows that repeat a doc_id are one
    document, judged by one of their texts, the same in every run.
    """
    spark = documents.sparkSession
    staged = Staged(spark, "near-copies")
    texts = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("version"))
    prints = texts.mapInArrow(_fingerprints(*banding(percent)), "doc_id bigint, version bigint, n_shingles bigint, content binary, bands array<bigint>")
    # the order of the structs decides between several texts of one doc_id
    one = F.min(F.struct("content", "version", "n_shingles", "bands")).alias("x")
    prints = staged.keep(prints.groupBy("doc_id").agg(one).select("doc_id", "x.*"))
    first = Staged(spark, "near-copies-sets").keep(
        prints.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    sets = prints.withColumnRenamed("doc_id", "id").join(first.select("id"), "id", "left_semi")
    groups = candidate_groups(sets, Staged(spark, "near-copies-bands"))
    groups = Staged(spark, "near-copies-groups").keep(groups.join(sets.select("id", "version", "n_shingles"), "id"))
    links = verified_links(groups, texts.withColumnRenamed("doc_id", "id"), ["id", "version"], percent, miss_probability)
    joined = connected_components(links, Staged(spark, "near-copies-links"))
    members = first.join(joined, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    return prints.join(members, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def without_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents, with all columns, of which each group of near copies keeps
    the one with the smallest doc_id. Of rows that repeat a doc_id one stays;
    rows without a doc_id all stay."""
    kept = near_copies(documents, percent).where("kept").select("doc_id")
    # the join leaves rows of a doc_id together, and no side is small enough to broadcast
    named = documents.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where("doc_id is null"))


def _fingerprints(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                windows, starts = hashing.shingles(hashing.words(part["text"]))
                filled = np.flatnonzero(np.diff(starts))
                keys = hashing.band_keys(hashing.minhashes(windows, starts, bands * rows), bands, rows)
                sets = [np.unique(windows[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                offsets = np.zeros(len(sets) + 1, np.int32)
                offsets[filled + 1] = bands
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "version": part["version"],
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "content": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    "bands": pa.ListArray.from_arrays(pa.array(np.cumsum(offsets), pa.int32()), pa.array(keys.ravel())),
                })

    return run
