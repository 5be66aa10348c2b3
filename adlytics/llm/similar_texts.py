"""Links between similar texts: banding, grouping and verification.

Texts that share a MinHash band are candidates. Instead of listing the pairs
of a bucket, every member is tied to the bucket's smallest id, and what hangs
together is one group of candidates. Each group's texts meet once, in blocks of
bounded size, and only the links that hold a group together leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import hashing
from adlytics.llm.components import connected_components
from adlytics.llm.staging import Staged

#: Texts, and word shingles in them, that meet in one block.
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 4_000_000

#: Signature values compared at once, and at most, when pairs are judged.
BATCH, SIGNATURE = 32, 128


def candidate_groups(banded: DataFrame, staged: Staged) -> DataFrame:
    """Columns ``id``, ``component`` of texts that share bands with others.

    ``banded`` has ``id`` and ``bands``, an array of band keys.
    """
    keys = banded.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("most")).where("a < most")
    return connected_components(keys.join(shared.select("key", "a"), "key").select("a", F.col("id").alias("b")), staged)


def verified_links(groups: DataFrame, texts: DataFrame, on: list[str], percent: int, miss_probability: float | None) -> DataFrame:
    """Links ``a``, ``b`` that join all texts of ``groups`` whose shingle sets
    have a Jaccard similarity of ``percent`` or more, directly or by others.

    ``groups`` also has ``n_shingles``, ``texts`` has the columns ``on`` that name
    a text, ``id`` among them, and ``text``. A group of more than one block is compared block by block, each pair of blocks in a
    task of its own. ``miss_probability`` is that of ``surviving``; with None,
    all pairs of a block are verified without looking at signatures.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    dealt = (
        groups.join(groups.groupBy("component").agg(blocks.alias("blocks")), "component")
        .hint("merge").join(texts, on)  # groups grow with the corpus: no side is broadcast, at any size
        .withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            (F.col("own") > F.col("other")).alias("second"), (F.col("own") != F.col("other")).alias("across"), "id", "text",
        )
    )
    together = dealt.repartition("task").sortWithinPartitions("task")
    return together.mapInArrow(_linker(percent, miss_probability), "a bigint, b bigint")


def _linker(percent: int, miss_probability: float | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sides, sets, signatures in _by_task(batches):
            links = links_of(sets, signatures, sides, percent, miss_probability)
            yield pa.record_batch({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def _by_task(batches: Iterator[pa.RecordBatch]):
    """Gathers the rows of each task, which follow each other."""
    task, ids, sides, sets, signatures = None, [], [], [], []
    for batch in batches:
        for part in hashing.slices(batch, "text"):
            windows, starts = hashing.shingles(hashing.words(part["text"]))
            signed = hashing.minhashes(windows, starts, SIGNATURE, skip=512).T
            columns = (part[x].to_pylist() for x in ("task", "id", "second", "across"))
            for k, (own, key, second, across) in enumerate(zip(*columns, strict=True)):
                if own != task and ids:
                    yield np.array(ids), np.array(sides), sets, np.array(signatures)
                    ids, sides, sets, signatures = [], [], [], []
                task = own
                ids.append(key)
                sides.append(1 + second if across else 0)
                sets.append(np.unique(windows[starts[k] : starts[k + 1]]))
                signatures.append(signed[k])
    if ids:
        yield np.array(ids), np.array(sides), sets, np.array(signatures)


@cache
def least_matches(seen: int, percent: int, miss_probability: float) -> int:
    """The fewest equal values among ``seen`` with which a pair stays.

    Under a uniform prior, a pair with m equal values is at least as similar as
    asked with the probability of at most m successes in ``seen`` + 1 draws.
    """
    share, total = percent / 100, 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * share**m * (1 - share) ** (seen + 1 - m)
        if total >= miss_probability:
            return m
    return seen


def surviving(signatures: np.ndarray, one: int, others: np.ndarray, percent: int, miss_probability: float) -> np.ndarray:
    """Those of ``others`` that may be similar to ``one``, judged batch by batch."""
    matches = np.zeros(len(others), np.int64)
    for at in range(0, SIGNATURE, BATCH):
        matches += (signatures[others, at : at + BATCH] == signatures[one, at : at + BATCH]).sum(1)
        stay = matches >= least_matches(at + BATCH, percent, miss_probability)
        others, matches = others[stay], matches[stay]
        if not len(others):
            break
    return others


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def links_of(sets: list, signatures: np.ndarray, sides: np.ndarray, percent: int, miss_probability: float | None) -> np.ndarray:
    """Index pairs that join all similar sets of one task.

    A pair is skipped if both are joined already. Where ``sides`` are not 0,
    only sets of different sides are compared.
    """
    root, links = np.arange(len(sets)), []
    for one in range(len(sets) - 1):
        others = np.arange(one + 1, len(sets))
        others = others[(root[others] != root[one]) & ((sides[others] != sides[one]) | (sides[one] == 0))]
        if miss_probability is not None and len(others):
            others = surviving(signatures, one, others, percent, miss_probability)
        for other in others:
            if root[other] != root[one] and similar(sets[one], sets[other], percent):
                links.append((one, other))
                root[root == root[other]] = root[one]
    return np.array(links, np.int64).reshape(-1, 2)
