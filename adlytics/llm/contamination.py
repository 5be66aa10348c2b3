"""Benchmark passages in training documents, found with Spark SQL alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.staging import Staged, free_name

WINDOW_WORDS = 10

#: A window takes some 200 bytes in memory, so this many take 200 MB at most.
#: More are joined with a shuffle.
BROADCAST_WINDOWS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: str) -> Column:
    """Runs of letters, digits and anything outside ASCII, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NO_WORD), "")


def _window_hash(length: int, at: str) -> str:
    """SQL for a hash of ``length`` words from place ``at`` on."""
    return f"xxhash64({', '.join(f'get(words, {at} + {k})' for k in range(length))})"


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``hash``, ``length``, ``passage``, ``items``.

    A window is 10 consecutive words; an item of fewer, but not none, is one.
    """
    words = benchmark.select("item_id", normal_words("text").alias("words")).where("size(words) > 0")
    words = words.withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    at = words.withColumn("at", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    passages = at.select("item_id", "length", F.expr("slice(words, at, length)").alias("words"))
    return (
        passages.select(F.expr(_window_hash(WINDOW_WORDS, "0")).alias("hash"), "length", F.array_join("words", " ").alias("passage"), F.col("item_id").cast("string").alias("item_id"))
        .groupBy("hash", "length", "passage").agg(F.collect_set("item_id").alias("items"))
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark windows in each document.

    Returns a row per document: ``doc_id``, ``version`` (a hash of its text),
    ``n_words``, ``spans`` (distinct ``at``, ``length`` of the windows found, in
    words from 0) and ``items`` (the benchmark items they come from, sorted).
    Null texts have no words; rows that repeat a doc_id and its text are one
    document. Items without an id count for the spans only.

    The windows of the benchmark are broadcast if their number is within
    ``BROADCAST_WINDOWS``. Documents are read once: every window's hash is looked
    up, the words of a hit are compared, and only hits and a row per document go
    through the shuffle. With more windows the hashes of all places are shuffled, and
    hits then meet the words of their document.
    """
    windows = Staged(documents.sparkSession, "benchmark-windows").keep(benchmark_windows(benchmark))
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    few = windows.count() <= BROADCAST_WINDOWS
    read = documents.select("doc_id", F.xxhash64("text").alias("version"), normal_words("text").alias("words"))
    read = read.select("*", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word")).drop("word")
    # most benchmarks have windows of one length only
    hashes = ", ".join(_window_hash(length, "at") for length in lengths or [WINDOW_WORDS])
    at = read.withColumn("hash", F.explode(F.expr(f"array({hashes})")))
    if not few:
        return _joined(documents, at.where("at is not null").select("doc_id", "version", "at", "hash").join(windows, "hash"))
    same = "passage = array_join(slice(words, at + 1, length), ' ')"
    hits = at.join(F.broadcast(windows), "hash", "left").withColumn("hit", F.expr(f"coalesce({same}, false)"))
    return (
        hits.where("hit or at = 0 or at is null").groupBy("doc_id", "version")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.collect_set(F.when(F.col("hit"), F.struct("at", "length"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit"), F.col("items")))))).alias("items"),
        )
    )


def _joined(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``contamination`` from places whose hashes are those of windows."""
    found = found.groupBy(F.col("doc_id").alias("key"), F.col("version").alias("text_version")).agg(F.collect_set(F.struct("at", "length", "passage", "items")).alias("found"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), normal_words("text").alias("words")).dropDuplicates(["doc_id", "version"])
    same = texts["doc_id"].eqNullSafe(found["key"]) & (texts["version"] == found["text_version"])
    hits = "filter(coalesce(found, array()), x -> x.passage = array_join(slice(words, x.at + 1, x.length), ' '))"
    return texts.join(found, same, "left").withColumn("hits", F.expr(hits)).select(
        "doc_id", "version", F.size("words").cast("bigint").alias("n_words"),
        F.expr("array_distinct(transform(hits, x -> named_struct('at', x.at, 'length', x.length)))").alias("spans"),
        F.expr("array_sort(array_distinct(flatten(transform(hits, x -> x.items))))").alias("items"),
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window
    found), ``n_items``, ``items_sha256`` (of the item ids, sorted as strings and
    joined by commas) and ``contaminated``."""
    inside = "flatten(transform(spans, s -> sequence(s.at, s.at + s.length - 1)))"
    return contamination(documents, benchmark).select(
        "doc_id", "n_words", F.size(F.array_distinct(F.expr(inside))).cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all columns, that hold no window of the benchmark."""
    bad = contamination(documents, benchmark).where("size(spans) > 0").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    same = documents["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(documents["text"]) == bad["_version"])
    return documents.join(bad, same, "left_anti")


def without_contaminated_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents with all columns; ``text`` lacks the words inside windows
    found, each with what follows it up to the next word."""
    bad = contamination(documents, benchmark).where("size(spans) > 0")
    key, version, hit = (free_name(documents, x) for x in ("_id", "_version", "_hit"))
    bad = bad.select(F.col("doc_id").alias(key), F.col("version").alias(version), F.expr(
        "array_distinct(flatten(transform(spans, s -> sequence(s.at, s.at + s.length - 1))))").alias(hit))
    same = documents["doc_id"].eqNullSafe(bad[key]) & (F.xxhash64(documents["text"]) == bad[version])
    word, gap = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(f"{word}+{gap}*"), F.lit(0))
    left = F.concat(F.regexp_extract("text", f"^{gap}*", 0), F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains(hit, i)), ""))
    joined = documents.join(bad, same, "left")
    return joined.withColumn("text", F.when(F.col(hit).isNull(), F.col("text")).otherwise(left)).select(*documents.columns)
