"""Turns raw documents into training text and token ids, stage by stage.

    run(spark, source_dir)

``source_dir`` holds ``documents`` and ``benchmark`` as Parquet tables. Each stage
takes the documents that its predecessor kept; all but the last return the
columns of ``documents``, the last one adds ``ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.contamination import without_contaminated
from adlytics.llm.fragment_bpe import with_token_ids
from adlytics.llm.jobs import table, tokenizer
from adlytics.llm.line_quality import with_quality_rules
from adlytics.llm.near_copies import without_near_copies
from adlytics.llm.secret_scan import without_secrets
from adlytics.llm.staging import Staged


def _counted(documents: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date with the text."""
    return documents.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drops poor documents, and lines that too many documents of a host share."""
    return _counted(with_quality_rules(documents))


def near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_copies(documents, percent=80)


def decontamination(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_contaminated(documents, table(spark, source_dir, "benchmark"))


def secret_masking(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Masks credentials."""
    return _counted(without_secrets(documents))


def token_encoding(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Adds each document's token ids, packed as little-endian 32-bit integers."""
    return with_token_ids(documents, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret masking", secret_masking),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages; each one's documents are stored before the next."""
    documents, staged = table(spark, source_dir, "documents"), Staged(spark, "corpus-pipeline")
    for _, stage in STAGES:
        documents = staged.keep(stage(spark, documents, source_dir))
        staged.drop_before(2)
    return documents
