"""Number parsing for export cells held as text (SQL-text expressions, see
:mod:`adlytics.functions.sqltext`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.sqltext import col, ident, in_list, literal
from adlytics.functions.text import missing_sql, strip_sql

# Characters a plain decimal number may contain besides digits (lower case):
# sign, point and exponent marker. Anything else must spell an infinity.
_NUMBER_CHARS = "0123456789+-.e"
_INFINITIES = ("", "inf", "infinity")

# What nearly every cell looks like: a number that needs no repair, and a whole one
# without leading zeros. One look spares them all other steps.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_WHOLE = r"^(0|[1-9][0-9]*)(\.0*)?\z"


def number_sql(e: str) -> str:
    """SQL: double value of the raw cell ``e``, or null when it is missing or
    junk.

    Leading and trailing white space is ignored; sign, decimal point,
    exponent and infinities are accepted. Spark's cast alone is too lenient
    (it takes ``1d``, ``0x1p3`` and ``NaN``), so only cells made of digits,
    sign, point and exponent marker, or spelling an infinity, are cast; the
    cast then rejects malformed ones such as ``1.2.3``. Infinities are
    repaired later, after ratios are computed. Adding 0 turns -0 into 0, so that
    both compare equal everywhere.
    """
    s = strip_sql(e)
    plain = f"translate(lower({s}), {literal(_NUMBER_CHARS)}, '') IN {in_list(_INFINITIES)}"
    ready = f"WHEN {e} RLIKE {literal(_PLAIN_NUMBER)} THEN try_cast({e} AS DOUBLE) + 0.0D"
    return f"CASE {ready} WHEN NOT {missing_sql(e)} AND {plain} AND {s} <> '' THEN try_cast({s} AS DOUBLE) + 0.0D END"


def parse_number(name: str) -> Column:
    """Parsed double of a numeric cell (see :func:`number_sql`)."""
    return col(number_sql(ident(name)))


def is_unparseable(name: str) -> Column:
    """True for a present cell that is not a number (``oops``, ``NAN``, ``1,000``)."""
    e = ident(name)
    return col(f"NOT {missing_sql(e)} AND ({number_sql(e)}) IS NULL")


def finite_or_zero(c: Column) -> Column:
    """Replace null, NaN and +/-infinity by 0.0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def _decimal_parts_sql(e: str):
    """SQL pieces of a decimal number without exponent: whether the cell is
    one, its sign, integer digits without leading zeros and fraction digits
    without trailing zeros. String functions only."""
    s = strip_sql(e)
    signed = f"(startswith({s}, '+') OR startswith({s}, '-'))"
    sign = f"(CASE WHEN {signed} THEN substr({s}, 1, 1) ELSE '' END)"
    body = f"(CASE WHEN {signed} THEN substr({s}, 2) ELSE {s} END)"
    digits_removed = f"translate({body}, '0123456789', '')"
    ok = f"(NOT {missing_sql(e)} AND {digits_removed} IN ('', '.') AND length({body}) > length({digits_removed}))"
    whole = f"TRIM(LEADING '0' FROM substring_index({body}, '.', 1))"
    frac = f"(CASE WHEN instr({body}, '.') > 0 THEN TRIM(TRAILING '0' FROM substring_index({body}, '.', -1)) ELSE '' END)"
    return ok, sign, whole, frac


def _ready_whole_sql(e: str) -> str:
    return f"WHEN {e} RLIKE {literal(_PLAIN_WHOLE)} THEN substring_index({e}, '.', 1)"


def integer_text_sql(e: str) -> str:
    ok, sign, whole, _ = _decimal_parts_sql(e)
    digits = f"(CASE WHEN {whole} = '' THEN '0' ELSE {whole} END)"
    return f"CASE {_ready_whole_sql(e)} WHEN {ok} THEN (CASE WHEN {sign} = '-' AND {digits} <> '0' THEN concat('-', {digits}) ELSE {digits} END) END"


def integer_text(name: str) -> Column:
    """Integer part of a decimal number as plain digits, exact at any length
    (``5000012345.0`` -> ``5000012345``); null when the cell is not a decimal
    number."""
    return col(integer_text_sql(ident(name)))


def decimal_identity_sql(e: str) -> str:
    ok, sign, whole, frac = _decimal_parts_sql(e)
    digits = f"(CASE WHEN {whole} = '' THEN '0' ELSE {whole} END)"
    body = f"(CASE WHEN {frac} = '' THEN {digits} ELSE concat({digits}, '.', {frac}) END)"
    zero = f"({digits} = '0' AND {frac} = '')"
    return f"CASE {_ready_whole_sql(e)} WHEN {ok} THEN (CASE WHEN {sign} = '-' AND NOT {zero} THEN concat('-', {body}) ELSE {body} END) END"


def decimal_identity(name: str) -> Column:
    """Canonical text of a decimal number's exact value (``007.50`` -> ``7.5``),
    used to compare order numbers by value; null when not a decimal number."""
    return col(decimal_identity_sql(ident(name)))
