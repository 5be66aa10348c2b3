"""What conversations have in common: their beginnings as one tree, with totals of
everything that goes on from each beginning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.centroids import TASK_WEIGHT, subtree_sums
from adlytics.llm.staging import Staged

#: A beginning is named by a polynomial of its turns' digests modulo this prime, so
#: that the names of a conversation's parts can be joined.
PRIME, BASE = 2**127 - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15
ROOT = bytes(16)
#: Conversation ids that are joined to one text at a time.
IDS_AT_ONCE = 10_000


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: str = "length(text)", task_weight: int = TASK_WEIGHT
) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's
    turns are ordered by ``turn``, null first; equal ones, by role and text. Null
    roles and texts are empty. Rows without a conv_id are left out. ``conversations``
    (``conv_id``) may name some that have no turns. ``size`` is what a turn costs, in
    SQL over its columns, such as its number of tokens.

    Returns ``conv_id`` (the smallest that begins so) and ``depth`` (the number of
    turns), which name the beginning, ``parent_conv_id`` (of the beginning without
    its last turn; null for the empty one), ``n_convs`` (that begin so),
    ``n_children`` (different next turns), ``n_leaves`` (complete longest sequences
    that begin so), ``saved`` (sizes that need not be stored again, as shared turns
    are stored once, from here on) and ``ends_sha256`` (of the ids of conversations
    that end here, ascending and joined by commas).

    A conversation of any length is dealt over several tasks, and so are the
    conversations that share a beginning.
    """
    staged = Staged(turns.sparkSession, "conversation-trie")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    named = _named(rows, size, staged)
    starts = named.select("conv_id")
    if conversations is not None:
        starts = starts.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    start = [F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("size")]
    named = named.union(starts.distinct().select("conv_id", *start))
    lengths = named.groupBy("conv_id").agg(F.max("depth").alias("length"))
    lines = staged.keep(named.join(lengths, "conv_id").withColumnRenamed("conv_id", "line"))

    least = [F.min(x).alias(x) for x in ("line", "depth", "parent", "size")]
    nodes = lines.groupBy("node").agg(*least, F.count("*").alias("n_convs"), F.sum(F.expr("length - depth + 1")).alias("weight"))
    # where all that come this far end, nothing goes on
    nodes = nodes.withColumns({"n_leaves": F.expr("cast(weight = n_convs as bigint)"), "saved": F.expr("(n_convs - 1) * size")})
    nodes = staged.keep(nodes)
    sums = subtree_sums(nodes, lines, ["n_leaves", "saved"], staged, task_weight)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("line").alias("parent_conv_id"))
    ends = _end_digests(lines.where("depth = length").select("node", F.col("line").alias("conv_id")))
    joined = nodes.drop("n_leaves", "saved").join(sums, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
    return joined.select(
        F.col("line").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def _named(rows: DataFrame, size: str, staged: Staged) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``node``, ``parent`` and ``size`` of all turns."""
    ordered = rows.withColumn("size", F.expr(f"cast({size} as bigint)")).repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    kept = ordered.select("conv_id", "role", "text", "size")
    parts = staged.keep(kept.mapInArrow(_numbered, "part int, conv_id bigint, depth int, node binary, parent binary, size bigint"))
    # a conversation may go on from one part to the next: one row a part tells how each ends
    carried, before = {}, None
    for end in sorted(parts.groupBy("part").agg(F.max(F.struct("conv_id", "depth", "node")).alias("x")).select("part", "x.*").collect()):
        carried[end.part] = before
        depth, name = (before[1:] if before and before[0] == end.conv_id else (0, 0))
        before = end.conv_id, depth + end.depth, _joined(name, end.node, end.depth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {x: batch[x].to_pylist() for x in ("part", "conv_id", "depth", "node", "parent", "size")}
            for i, (part, key, depth) in enumerate(zip(out["part"], out["conv_id"], out["depth"], strict=True)):
                early = carried[part]
                if early and early[0] == key:
                    out["node"][i] = _joined(early[2], out["node"][i], depth).to_bytes(16)
                    out["parent"][i] = _joined(early[2], out["parent"][i], depth - 1).to_bytes(16)
                    out["depth"][i] += early[1]
            yield _turn_rows(**{x: out[x] for x in out if x != "part"})

    return parts.mapInArrow(run, "conv_id bigint, depth int, node binary, parent binary, size bigint")


def _joined(name: int, further: bytes, turns: int) -> int:
    """The name of a beginning and ``turns`` more turns."""
    return (name * pow(BASE, turns, PRIME) + int.from_bytes(further)) % PRIME


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depths and names as if each conversation began in this part."""
    part, own, depth, name = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        depths, nodes, parents = [], [], []
        for key, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text")), strict=True):
            if key != own:
                own, depth, name = key, 0, 0
            parents.append(name.to_bytes(16))
            turn = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            depth, name = depth + 1, (name * BASE + int.from_bytes(turn)) % PRIME
            depths.append(depth)
            nodes.append(name.to_bytes(16))
        yield _turn_rows(part=[part] * len(batch), conv_id=batch["conv_id"], depth=depths, node=nodes, parent=parents, size=batch["size"])


def _turn_rows(**columns) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "conv_id": pa.int64(), "depth": pa.int32(), "node": pa.binary(), "parent": pa.binary(), "size": pa.int64()}
    return pa.record_batch({x: pa.array(values, kinds[x]) for x, values in columns.items()})


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of ``node`` and ``conv_id``. The ids are joined in
    many tasks; the one that digests a node's reads long texts, one at a time."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            out = []
            for own, key in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if ids and (own != node or len(ids) == IDS_AT_ONCE):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = own
                ids.append(key)
            yield _text_rows(out)
        yield _text_rows([(node, ids[0], ",".join(map(str, ids)))] if ids else [])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            out = []
            for own, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    out += [(node, digest.hexdigest())] if digest else []
                    node, digest = own, hashlib.sha256()
                digest.update(text.encode())
            yield _digest_rows(out)
        yield _digest_rows([(node, digest.hexdigest())] if digest else [])

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInArrow(texts, "node binary, first bigint, ids string").repartition("node").sortWithinPartitions("node", "first")
    return joined.mapInArrow(digests, "node binary, ends_sha256 string")


def _text_rows(rows: list[tuple]) -> pa.RecordBatch:
    nodes, first, ids = zip(*rows) if rows else [()] * 3
    return pa.record_batch({"node": pa.array(nodes, pa.binary()), "first": pa.array(first, pa.int64()), "ids": pa.array(ids, pa.string())})


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else [()] * 2
    return pa.record_batch({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
