"""Quality rules for web documents, in Spark SQL alone.

A document is measured on its own, and its lines are compared with those of
the other documents of its host: menus, notices and other furniture of a site
are lines that many of its documents have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.staging import Staged, free_name

MIN_WORDS = 50
#: Percent of the words that may lie in repeated windows of three words.
MAX_REPEATED = 50

#: A line is furniture if it is in more than this many different documents of a
#: host, however many the host has.
MAX_DOCUMENTS = 10
#: A document is depleted if removal leaves less than this share of its words.
LEAST_LEFT = 0.5

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _line_hash(line: Column) -> Column:
    """Lines that differ in case or outer white space only are the same."""
    return F.xxhash64(F.lower(F.regexp_replace(line, rf"^{SPACE}|{SPACE}$", "")))


def measured(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``host``, ``version`` (a hash of the text), the word
    and line figures, and ``lines``: the hash and number of words of each line."""
    text = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    split = text.select("*", _words("text").alias("words"), F.filter(F.split("text", "\n", -1), lambda x: x.rlike(NOT_SPACE)).alias("parts"))
    # a number per window that holds its hash above its place, so that equal windows are neighbours once sorted
    packed = (
        "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> "
        "pmod(xxhash64(word, get(words, i + 1), get(words, i + 2)), 9223372036854775807 div size(words)) * size(words) + i))"
    )
    split = split.select("*", F.size("words").alias("n"), F.expr(packed).alias("windows"))
    twice = "filter(windows, (x, i) -> x div n = get(windows, i + 1) div n or x div n = get(windows, i - 1) div n)"
    split = split.withColumn("twice", F.expr(f"transform({twice}, x -> x % n)"))
    return split.select(
        "doc_id", "host", F.xxhash64("text").alias("version"), F.col("n").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("parts") - F.size(F.array_distinct("parts"))).cast("bigint").alias("n_dup_lines"),
        F.size(F.array_distinct(F.expr("flatten(transform(twice, x -> array(x, x + 1, x + 2)))"))).cast("bigint").alias("n_repeat_words"),
        F.transform("parts", lambda x: F.struct(_line_hash(x).alias("line"), F.size(_words(x)).alias("words"))).alias("lines"),
    )


def frequent_lines(read: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host``, ``line`` of lines in too many different documents of a host, and
    ``home``, the first document that has it. Documents with equal texts count once."""
    lines = read.select("host", "version", "doc_id", F.explode("lines.line").alias("line"))
    once = lines.groupBy("host", "line", "version").agg(F.min("doc_id").alias("doc_id"))
    shared = once.groupBy("host", "line").agg(F.count("*").alias("with_line"), F.min(F.struct("doc_id", "version")).alias("first"))
    return shared.where(F.col("with_line") > max_documents).select("host", "line", F.col("first.version").alias("home"))


def _depletion(read: DataFrame, max_documents: int) -> DataFrame:
    """``host``, ``version``, ``removed_words`` and ``removed_lines`` of the texts that
    have frequent lines, and ``foreign_words`` and ``foreign_lines``, those of them
    that are at home elsewhere."""
    lines = read.select("host", "version", "doc_id", F.posexplode("lines").alias("place", "x")).select("host", "version", "place", "x.*")
    found = lines.join(frequent_lines(read, max_documents), ["host", "line"]).distinct()
    foreign = F.col("version") != F.col("home")
    return found.groupBy("host", "version").agg(
        F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"),
        F.coalesce(F.sum(F.when(foreign, F.col("words"))), F.lit(0)).alias("foreign_words"), F.collect_set(F.when(foreign, F.col("line"))).alias("foreign_lines"),
    )


def quality_report(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """One row for each row of ``documents``, with its figures and the verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows found twice or more), ``base_failed`` (too short or too
    repetitive), ``removed_words`` (words in lines that too many documents of the
    host have) and ``kept``: neither failed nor depleted by that removal.

    Null texts have no words and fail. A null host counts as an empty one. Rows
    with equal texts get equal verdicts and count once for their lines.
    """
    read = Staged(documents.sparkSession, "line-quality").keep(measured(documents))
    return _judged(read, max_documents).drop("host", "version", "lines", "removed_lines")


def _judged(read: DataFrame, max_documents: int) -> DataFrame:
    """Versions of one article have nearly all lines in common. The first one, where
    these are at home, keeps them if it would be depleted otherwise."""
    found = read.join(_depletion(read, max_documents), ["host", "version"], "left").fillna(0, ["removed_words", "foreign_words"])
    enough = {x: F.col("n_words") - F.col(f"{x}_words") >= LEAST_LEFT * F.col("n_words") for x in ("removed", "foreign")}
    at_home = ~enough["removed"] & enough["foreign"]
    found = found.withColumns({f"removed_{x}": F.when(at_home, F.col(f"foreign_{x}")).otherwise(F.col(f"removed_{x}")) for x in ("words", "lines")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough["removed"])
    return judged.drop("foreign_words", "foreign_lines")


def with_quality_rules(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that ``quality_report`` keeps, with all columns; ``text``
    lacks the lines that too many documents of the host have."""
    read = Staged(documents.sparkSession, "line-quality").keep(measured(documents))
    host, version, removed = (free_name(documents, x) for x in ("_host", "_version", "_removed"))
    kept = _judged(read, max_documents).where("kept").select(
        F.col("host").alias(host), F.col("version").alias(version), F.col("removed_lines").alias(removed)
    ).dropDuplicates([host, version])
    same = (F.coalesce(documents["source"], F.lit("")) == kept[host]) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == kept[version])
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda x: ~x.rlike(NOT_SPACE) | ~F.array_contains(removed, _line_hash(x))), "\n")
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(left)
    # what is kept grows with the corpus, so it is never broadcast
    return documents.join(kept.hint("merge"), same).withColumn("text", text).select(*documents.columns)
