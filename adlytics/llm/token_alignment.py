"""Which tokens of two tokenizers cover the same bytes of a corpus.

Texts are aligned a unit at a time: a word with the white space before it. Neither
tokenizer has a token that goes on after a unit, so a unit's tokens are the same in
every text, and each worker encodes a repeated unit once.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlytics.llm import hashing
from adlytics.llm.byte_tokens import byte_encoding
from adlytics.llm.staging import Staged

#: A unit ends where a space or a line break follows anything but white space.
UNIT = re.compile(r"[ \n]\s*\S+(?:[^\S \n]\s*\S+)*(?:\s+\Z)?|[ \n]\s*\Z")
#: Stands before units that are encoded together; both tokenizers cut after it.
START = " x"
#: Units that are encoded together.
AT_ONCE = 20_000
#: Units that a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: Bytes of text whose units are listed together.
BUNDLE_BYTES = 16 << 20

DOCUMENT = {
    "doc_id": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string",
    "units": "array<int>",
}
#: Of a bundle: the distinct pairs of its links, how often each occurs, and which
#: of them the links of each unit are.
BUNDLE = {"pairs": "array<bigint>", "times": "array<bigint>", "unit_links": "array<int>", "unit_ends": "array<int>"}
SCHEMA = {"bundle": "string", **DOCUMENT, **BUNDLE}


def token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte before which each token ends.

    ``begins`` and ``ends`` are the places in bytes that the tokenizer reports.
    Tokens inside one character report all of it or nothing; they end where their
    own bytes do, whose numbers are ``sizes``.
    """
    inside = np.append(begins[1:] < ends[:-1], False) | (begins >= ends)
    return np.where(inside, np.cumsum(sizes), ends)


def byte_places(text: str) -> np.ndarray:
    """How many bytes stand before each character, and in the whole text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligns units and remembers them by number."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        byte_encoding(a_file)  # raises if it is no plain byte-level file
        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_sizes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search("[^▁]▁|\n", x) for x in pieces):
            raise ValueError(f"{b_file} has pieces that hold parts of two words")
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        #: Of each unit: its groups as text, null if a tokenizer changes it.
        self.groups: list[str | None] = []
        #: Of each unit: tokens of both kinds and groups, and where its links end.
        self.sizes, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def learn(self) -> None:
        """Aligns all units that have been numbered since."""
        new = list(islice(self.numbers, len(self.groups), None))
        for at in range(0, len(new), AT_ONCE):
            self._align(new[at : at + AT_ONCE])

    def _align(self, units: list[str]) -> None:
        text = START + "".join(units)
        pieces = self.b.encode(text[1:], return_type="proto", num_threads=1).pieces  # puts a space before a text
        b = np.array([x.id for x in pieces])
        whole = b"".join(map(self.b_bytes.__getitem__, b.tolist())) == text.encode()
        if len(units) > 1 and (not whole or any(x[-1].isspace() for x in units[:-1])):
            # white space at the end of a text would run into the next unit
            half = len(units) // 2
            self._align(units[:half])
            self._align(units[half:])
            return
        if not whole:
            self.groups.append(None)
            self.sizes.extend((0, 0, 0))
            self.ends.append(len(self.links))
            return
        encoded = self.a.encode(text, add_special_tokens=False)
        a, bytes_before = np.array(encoded.ids), byte_places(text)
        places = bytes_before[np.array(encoded.offsets)]
        a_ends = token_ends(places[:, 0], places[:, 1], self.a_sizes[a])
        b_ends = token_ends(np.array([x.begin for x in pieces]) + 1, np.array([x.end for x in pieces]) + 1, self.b_sizes[b])
        # every stretch between two ends of either kind belongs to one token of each
        both = np.sort(np.concatenate([a_ends, b_ends]))
        again = np.append(both[1:] == both[:-1], False)
        stretches, common = both[~again], both[again]
        links = a[np.searchsorted(a_ends, stretches)] << 32 | b[np.searchsorted(b_ends, stretches)]
        stops = bytes_before[len(START) + np.cumsum([0, *map(len, units)])]
        per_unit = [np.searchsorted(x, stops, "right") for x in (a_ends, b_ends, common, stretches)]
        self.sizes.frombytes(np.diff(np.stack(per_unit[:3], 1), axis=0).astype(np.int64).tobytes())
        before = len(self.links) - per_unit[3][0]
        self.links.frombytes(links[per_unit[3][0] :].astype(np.int64).tobytes())
        self.ends.frombytes((before + per_unit[3][1:]).astype(np.int64).tobytes())
        texts = [list(map(str, x.tolist())) for x in (a, b)]
        cuts = [[0, *np.searchsorted(x, common, "right").tolist()] for x in (a_ends, b_ends)]
        groups = [f"{','.join(texts[0][i:j])}|{','.join(texts[1][k:m])}" for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        inside = per_unit[2].tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip(inside, inside[1:])]


@cache
def aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def token_alignment(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Aligns the tokens of each text under two tokenizers.

    ``a_file`` is a byte-level file of the tokenizers library, ``b_file`` one of
    sentencepiece with byte fallback. Both encode the text with a space before it,
    and strings of special tokens as ordinary text. Bytes after which a token of
    both ends cut them into groups; a link is a pair of tokens that share bytes.

    Returns for each row of ``documents``: ``doc_id``, the numbers of tokens ``n_a``
    and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its second token in all documents), ``count_sum`` (over the
    links, how often their pair is linked in all documents) and ``groups_sha256``
    (of the groups' ids). Texts that are null or empty, or that a tokenizer does not
    give back unchanged, have no tokens and an empty ``groups_sha256``.

    The links of a pair are counted per bundle of documents before Spark adds them
    up; each bundle gets back the counts of its own pairs, and only those.
    """
    staged = Staged(documents.sparkSession, "token-alignment")
    texts = documents.select("doc_id", "text")
    read = staged.keep(texts.mapInArrow(_aligned(a_file, b_file), ", ".join(map(" ".join, SCHEMA.items()))))
    bundles = read.where("pairs is not null")
    pairs = bundles.select("bundle", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select("bundle", "place", F.col("x.pairs").alias("pair"), "x.times")
    total = staged.keep(pairs.groupBy("pair").agg(F.sum("times").alias("total")))
    most = total.groupBy(F.expr("pair & 4294967295").alias("b")).agg(F.max("total").alias("most"))
    judged = total.withColumn("b", F.expr("pair & 4294967295")).join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = pairs.join(judged.hint("merge"), "pair").groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("known"))
    first = bundles.join(known.hint("merge"), "bundle").select(
        "bundle", F.lit(0).alias("part"), *[F.lit(None).cast(kind).alias(x) for x, kind in DOCUMENT.items()],
        "unit_links", "unit_ends", F.col("known.total").alias("totals"), F.col("known.best").alias("bests"),
    )
    rest = read.where("pairs is null").select(
        "bundle", F.lit(1).alias("part"), *DOCUMENT, "unit_links", "unit_ends",
        F.lit(None).cast("array<bigint>").alias("totals"), F.lit(None).cast("array<boolean>").alias("bests"),
    )
    together = first.union(rest).repartition("bundle").sortWithinPartitions("bundle", "part")
    return together.mapInArrow(_summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def _aligned(a_file: str, b_file: str):
    """A row for each document, and one for each bundle of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(a_file, b_file)
        for batch in batches:
            for part in hashing.slices(batch, "text", BUNDLE_BYTES):
                yield from _bundle(own, part)

    return run


def _bundle(own: Aligner, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(own.numbers) > REMEMBERED:
        own.forget()
    texts = (x.as_py() for x in part["text"])
    documents = [np.array(list(map(own.numbers.__getitem__, UNIT.findall(f" {text}") if text else [])), np.int64) for text in texts]
    own.learn()
    sizes, ends, groups = np.array(own.sizes).reshape(-1, 3), np.array(own.ends), own.groups
    changed, rows = np.array([x is None for x in groups], bool), []
    for i, units in enumerate(documents):
        if changed[units].any():
            documents[i] = units = units[:0]
        digest = hashlib.sha256(";".join(map(groups.__getitem__, units.tolist())).encode()).hexdigest() if len(units) else ""
        rows.append((*sizes[units].sum(0).tolist(), int((ends[units + 1] - ends[units]).sum()), digest))
        units.sort()  # sums need no order, and sorted numbers take less space
    name = uuid.uuid4().hex
    used, places = np.unique(np.concatenate(documents), return_inverse=True)
    cuts = np.cumsum([0, *map(len, documents)])
    sums = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*rows, strict=True), strict=True))
    yield _rows(len(part), name, {"doc_id": part["doc_id"], **sums, "units": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(places.astype(np.int32)))})

    size = ends[used + 1] - ends[used]
    stops = np.cumsum(size)
    inside = np.arange(size.sum()) + np.repeat(ends[used] - stops + size, size)
    pairs, which = np.unique(np.array(own.links, np.int64)[inside], return_inverse=True)
    times = np.bincount(which, np.repeat(np.bincount(places, minlength=len(used)), size), len(pairs)).astype(np.int64)
    lists = {"pairs": pairs, "times": times, "unit_links": which.astype(np.int32), "unit_ends": stops.astype(np.int32)}
    yield _rows(1, name, {k: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for k, x in lists.items()})


KINDS = {"string": pa.string(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}


def _rows(count: int, bundle: str, given: dict) -> pa.RecordBatch:
    given = {"bundle": [bundle] * count, **given}
    return pa.record_batch({x: pa.array(given[x], KINDS[kind]) if x in given else pa.nulls(count, KINDS[kind]) for x, kind in SCHEMA.items()})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up what the links of each document's units count. A bundle's own row
    comes before those of its documents."""
    for batch in batches:
        best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for i, part in enumerate(batch["part"].to_pylist()):
            if part == 0:
                links, stops, totals, bests = (batch[x][i].values.to_numpy(zero_copy_only=False) for x in ("unit_links", "unit_ends", "totals", "bests"))
                per_unit = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[np.concatenate([[0], stops])]) for x in (totals, bests.astype(np.int64))]
            elif len(units := batch["units"][i].values.to_numpy()):
                total[i], best[i] = (x[units].sum() for x in per_unit)
        out = {**{x: batch[x] for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}, "n_best": pa.array(best), "count_sum": pa.array(total), "groups_sha256": batch["groups_sha256"]}
        yield pa.record_batch(out).filter(pc.equal(batch["part"], 1))
