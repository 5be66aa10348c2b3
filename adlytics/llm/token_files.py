"""Token ids of a corpus in ORC files.

ORC stores integers run-length encoded in stripes that tasks read side by side;
row indexes and a Bloom filter on the document ids let a reader skip stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.byte_tokens import byte_encoding, encode
from adlytics.llm.ordered_files import with_start

END_ID = 0


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encodes every text, ends it with id 0, and writes ids by ascending doc_id.

    Columns: ``doc_id``, ``offset`` (ids before the document in its file) and
    ``ids``. Null texts are empty, and hold the end id alone. A null doc_id comes
    first; documents of equal ids are ordered by their texts' hashes.
    """
    ordered = (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, total = byte_encoding(tokenizer_file), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.append(encode(encoding, text.as_py()), np.uint32(END_ID)) for text in part["text"]]
                starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                flat = pa.array(np.concatenate(ids).view(np.int32))
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "offset": pa.array(total + starts[:-1]), "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), flat),
                })
                total += int(starts[-1])

    encoded = ordered.mapInArrow(run, "doc_id bigint, offset bigint, ids array<int>")
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", True).option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``offset`` and ``ids``. Filters on doc_id skip stripes."""
    return spark.read.schema("doc_id bigint, offset bigint, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, cuts = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    stored = read_token_files(spark, path).select("doc_id", "offset", F.size("ids").cast("bigint").alias("n_tokens"), "ids")
    placed = with_start(stored, "doc_id", "offset", "n_tokens").select("doc_id", "start", "n_tokens", "ids")
    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
