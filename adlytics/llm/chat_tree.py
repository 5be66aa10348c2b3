"""Conversations as one prefix tree of token sequences.

Conversations that begin with the same turns share them: every distinct
beginning is a node, whose turn is tokenized and stored once. Nodes lie depth
first, so that all that goes on from a node directly follows it: one interval
per node tells which tokens attend to it, however long its conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.byte_tokens import byte_encoding, encode_plain
from adlytics.llm.chat_format import format_turn, read_turn, unescape
from adlytics.llm.ordered_files import with_start
from adlytics.llm.staging import Staged


@dataclass
class ChatTree:
    """``nodes``: a row per distinct beginning, with ``node``, ``parent`` (null:
    none), ``start`` (place of its first token in the whole sequence),
    ``position`` (of its first token in its conversations), ``ids``,
    ``loss_from`` and ``loss_to`` (the tokens to learn, counted in ``ids``) and
    ``attention`` (``from``, ``to``: the interval of places whose tokens see this
    node's, being its own and those of all that goes on from it). A token so sees
    its ancestors, and of its own node what is before it.

    ``turns``: ``conv_id``, ``depth`` and ``node`` of every turn."""

    nodes: DataFrame
    turns: DataFrame


def chat_tree(conversations: DataFrame, tokenizer_file: str) -> ChatTree:
    """Builds the tree of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``; equal ones, by role and text, so a repeated
    row is a turn of its own. Null texts and roles are empty, rows without a
    conv_id are one conversation. Only assistant texts are learnt. Apart from the
    digests of one conversation's turns, 16 bytes each, nothing is gathered.
    """
    spark = conversations.sparkSession
    staged = Staged(spark, "chat-tree")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    turns = staged.keep(rows.mapInArrow(_beginnings, "conv_id bigint, depth int, node binary, parent binary, role string, text string"))

    # sorted by their digests, conversations with a common beginning lie together, the shorter one first
    path = F.array_sort(F.collect_list(F.struct("depth", "node"))).getField("node").alias("path")
    paths = turns.groupBy("conv_id").agg(path).select("path").distinct().repartitionByRange("path").sortWithinPartitions("path")
    ranked = staged.keep(paths.withColumn("rank", F.monotonically_increasing_id()).select("rank", F.posexplode("path").alias("depth", "node")))

    # a node lies where the first conversation that has it adds its own turns
    places = ranked.groupBy("node").agg(F.min("rank").alias("rank"), F.min("depth").alias("depth"), F.max("rank").alias("last"))
    ordered = turns.select("node", "parent", "role", "text").dropDuplicates(["node"]).join(places, "node")
    ordered = ordered.repartitionByRange("rank", "depth").sortWithinPartitions("rank", "depth")
    schema = "node binary, parent binary, rank bigint, depth int, last bigint, offset bigint, ids array<int>, loss_from int, loss_to int"
    stored = staged.keep(ordered.mapInArrow(_tokenized(tokenizer_file), schema))
    stored = stored.withColumns({"size": F.size("ids").cast("bigint"), "place": F.struct("rank", "depth")})
    placed = with_start(stored, "place", "offset", "size")

    ends = placed.groupBy(F.col("rank").alias("last")).agg(F.max(F.col("start") + F.col("size")).alias("to"))
    before = Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.join(stored.select("node", "size", F.col("rank").alias("first")), "node")
    positions = sizes.withColumn("position", F.coalesce(F.sum("size").over(before), F.lit(0))).where("rank = first").select("node", "position")
    nodes = placed.join(ends, "last").join(positions, "node").select(
        "node", "parent", "start", "position", "ids", "loss_from", "loss_to", F.struct(F.col("start").alias("from"), "to").alias("attention")
    )
    return ChatTree(staged.keep(nodes), turns.select("conv_id", "depth", "node"))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the digest of a conversation's beginning up to each turn, and the one before."""
    conversation, depth, node = None, -1, None
    for batch in batches:
        depths, nodes, parents = [], [], []
        for key, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text")), strict=True):
            if key != conversation:
                conversation, depth, node = key, -1, None
            parents.append(node)
            depth, node = depth + 1, hashlib.blake2b((node or b"") + f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            depths.append(depth)
            nodes.append(node)
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "depth": pa.array(depths, pa.int32()), "node": pa.array(nodes, pa.binary()),
            "parent": pa.array(parents, pa.binary()), "role": batch["role"], "text": batch["text"],
        })


def _tokenized(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, total = byte_encoding(tokenizer_file), 0
        for batch in batches:
            turns = []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                parts = [encode_plain(encoding, x) for x in format_turn(role, text)]
                learnt = len(parts[0]), len(parts[0]) + len(parts[1]) * (role == "assistant")
                turns.append((total, np.concatenate(parts).view(np.int32), *learnt))
                total += len(turns[-1][1])
            offset, ids, first, last = zip(*turns) if turns else [()] * 4
            yield pa.record_batch({
                **{x: batch[x] for x in ("node", "parent", "rank", "depth", "last")},
                "offset": pa.array(offset, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32())),
                "loss_from": pa.array(first, pa.int32()), "loss_to": pa.array(last, pa.int32()),
            })

    return run


@dataclass
class _Read:
    """What has been read of one conversation."""

    conv_id: int | None
    n_turns: int = 0
    turns: object = field(default_factory=hashlib.sha256)
    loss_chars: int = 0
    loss: object = field(default_factory=hashlib.sha256)
    formatted_chars: int = 0

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(tree: ChatTree, tokenizer_file: str) -> DataFrame:
    """Reads every conversation back from the tree's tokens.

    Per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line
    end, text, line end of each turn), ``loss_chars`` and ``loss_sha256`` (of the
    texts under the loss mask) and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, own = byte_encoding(tokenizer_file), None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if own is None or row["conv_id"] != own.conv_id:
                    done += [own.row()] if own else []
                    own = _Read(row["conv_id"])
                formatted = encoding.decode(row["ids"])
                learnt = unescape(encoding.decode(row["ids"][row["loss_from"] : row["loss_to"]]))
                own.n_turns += 1
                own.turns.update("{}\n{}\n".format(*read_turn(formatted)).encode())
                own.loss_chars += len(learnt)
                own.loss.update(learnt.encode())
                own.formatted_chars += len(formatted)
            yield _digest_batch(done)
        yield _digest_batch([own.row()] if own else [])

    rows = tree.turns.join(tree.nodes.select("node", "ids", "loss_from", "loss_to"), "node")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "depth").select("conv_id", "ids", "loss_from", "loss_to")
    return rows.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    return pa.record_batch({name: pa.array([x[i] for x in rows], kind) for i, (name, kind) in enumerate(kinds.items())})
