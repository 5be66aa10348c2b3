"""Corpus jobs over a folder of Parquet tables: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).

Each job runs one operator over a whole table and returns one DataFrame.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import contamination, language, line_quality, near_copies, paragraphs, secret_scan, toxicity
from adlytics.llm.fragment_bpe import with_token_ids
from adlytics.llm.staging import new_path
from adlytics.llm.token_alignment import token_alignment
from adlytics.llm.token_counts import token_counts
from adlytics.llm.token_files import token_index, write_token_files

#: From this probability on a document counts as toxic.
TOXIC_FROM = 0.3
#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 512


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(count: int) -> Column:
    """Deals documents into ``count`` folds, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def repeated_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paragraph that other places repeat, and which place keeps it."""
    return paragraphs.repeated_paragraphs(table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and whose."""
    return contamination.contamination_report(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is held out."""
    documents = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.toxicity_of(documents, toxicity.train_on(documents, labels))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document; a third of the labels is held out."""
    documents = table(spark, source_dir, "documents")
    labels = documents.where(_fold(3) != 1).select("doc_id", F.col("lang").alias("label"))
    judged = language.language_of(documents, language.train_on(documents, labels))
    return judged.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_scan.secret_report(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of each document and whether the rules keep it."""
    return line_quality.quality_report(table(spark, source_dir, "documents"))


def stored_token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the corpus as token files and lists what they hold."""
    path = new_path(spark, "token-files")
    write_token_files(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return token_index(spark, path)


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    encoded = with_token_ids(table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer("word_bpe_49k.json"), decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether they are more than one sequence holds."""
    counted = token_counts(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary line up."""
    return token_alignment(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
