"""Text repair: missing-value tokens, white-space stripping and title case."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import ArrowUDFType

from adlytics.functions.sqltext import col, ident, in_list, literal

# Cells that the exports use for "no value"; they compare equal to each other
# and to null.
MISSING_TOKENS = (
    "",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "#N/A",
    "#NA",
    "<NA>",
)

# Cleaned labels that mean "unknown" (compared after stripping and title case).
UNKNOWN_SPELLINGS = ("Nan", "None", "Null", "", "Na", "N/A")

UNKNOWN = "Unknown"

# Characters stripped from both ends of a cell: Unicode white space plus the
# ASCII information separators, the set Python's str.strip() removes.
EDGE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The empty place before a word: a letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"

# Texts in which only a space can come before a word.
_PLAIN_WORDS = "^[A-Za-z ]*$"

# Texts of characters that either have no case, or one letter for each case: accented
# Latin, Greek without sigma, Cyrillic, punctuation, signs and emoji.
_SIMPLE_CASE = re.compile(
    "[\x00-\xa9\xab-\xb4\xb6-\xb9\xbb-\xde\xe0-\u012f\u0132-\u0137\u0139-\u0148\u014a-\u017e"
    "\u0391-\u03a1\u03a4-\u03a9\u03ac-\u03af\u03b1-\u03c1\u03c4-\u03c9\u03cc-\u03ce\u0400-\u045f"
    "\u2010-\u2027\u20a0-\u20bf\u2600-\u27bf\ufe0f\U0001f300-\U0001f64f\U0001f680-\U0001f6ff\U0001f900-\U0001f9ff]*"
)


def missing_sql(e: str) -> str:
    """SQL: true when the raw cell ``e`` is null or exactly a missing token."""
    return f"({e} IS NULL OR {e} IN {in_list(MISSING_TOKENS)})"


def strip_sql(e: str) -> str:
    """SQL: ``e`` without leading and trailing white space."""
    return f"btrim({e}, {literal(EDGE_SPACE)})"


def title_sql(e: str) -> str:
    """SQL: ``e`` with every letter that starts the text or follows a
    non-letter upper-cased and every other letter lower-cased.

    Spark's ``initcap`` only treats spaces as word breaks, which is enough for
    plain words. Any other text is split where its words start, and every piece
    is capitalised.
    """
    pieces = f"transform(split({e}, {literal(_WORD_START)}), _w -> concat(upper(substr(_w, 1, 1)), lower(substr(_w, 2))))"
    return f"CASE WHEN {e} RLIKE {literal(_PLAIN_WORDS)} THEN initcap({e}) ELSE array_join({pieces}, '') END"


def label_from_titled_sql(raw: str, titled_text: str) -> str:
    """SQL: ``Unknown`` for missing cells and spellings of "nothing", else
    the title-cased text."""
    return f"CASE WHEN {missing_sql(raw)} OR {titled_text} IN {in_list(UNKNOWN_SPELLINGS)} THEN {literal(UNKNOWN)} ELSE {titled_text} END"


def missing_to_null(name: str) -> Column:
    """The cell, or null when it is null or exactly one of the missing tokens."""
    e = ident(name)
    return col(f"CASE WHEN {missing_sql(e)} THEN NULL ELSE {e} END")


def is_missing(name: str) -> Column:
    """True when the raw cell is null or a missing token (never null)."""
    return col(missing_sql(ident(name)))


def strip_space(name: str) -> Column:
    """The cell without leading and trailing white space (tabs, no-break
    spaces, ideographic spaces)."""
    return col(strip_sql(ident(name)))


def title_case(name: str) -> Column:
    """Title case of a column: ``tof_broad-IN 2x`` -> ``Tof_Broad-In 2X``."""
    return col(title_sql(ident(name)))


def _simple_titles():
    """A function for tasks: title case of texts with simple cases, null for all others.
    It is sent whole, so executors need not have this package."""
    simple = _SIMPLE_CASE

    def titles(texts: pa.Array) -> pa.Array:
        others = pc.invert(pc.string_is_ascii(texts))
        found = [x.title() if simple.fullmatch(x) else None for x in texts.filter(others).to_pylist()]
        return pc.replace_with_mask(pc.ascii_title(texts), others, pa.array(found, texts.type))

    return titles


def title_case_of_many(name: str) -> Column:
    """The same as :func:`title_case` of the stripped cell, for columns of many rows:
    texts with simple cases are capitalised a batch at a time."""
    stripped = strip_sql(ident(name))
    simple = F.arrow_udf(_simple_titles(), T.StringType(), ArrowUDFType.SCALAR)
    return F.coalesce(simple(col(stripped)), col(title_sql(stripped)))


def clean_label(name: str) -> Column:
    """Cleaned categorical label: strip, title case, and ``Unknown`` for
    missing cells and for the spellings of "nothing" in ``UNKNOWN_SPELLINGS``.
    :func:`clean_labels` does the same for several columns while computing
    each title case once."""
    e = ident(name)
    return col(label_from_titled_sql(e, title_sql(strip_sql(e))))


def clean_labels(df, mapping, keep):
    """Select ``keep`` plus one cleaned label per (raw column, name) pair of
    ``mapping``. The title-cased text is materialised in a first projection,
    which the optimizer keeps separate because it is used twice."""
    staged = df.select(
        *keep,
        *[F.col(raw) for raw, _ in mapping],
        *[title_case_of_many(raw).alias(f"{name}__titled") for raw, name in mapping],
    )
    return staged.select(
        *keep,
        *[col(label_from_titled_sql(ident(raw), ident(f"{name}__titled"))).alias(name) for raw, name in mapping],
    )
