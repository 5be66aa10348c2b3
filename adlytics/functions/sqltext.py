"""Helpers for writing column expressions as Spark SQL text.

Expressions built from many small ``pyspark.sql.functions`` calls cost one
round trip to the JVM per node; the cleaning expressions have hundreds of
nodes per column. Writing them as SQL text and handing each to
``F.expr`` once keeps query construction fast. Spark parses the text into
the same expression tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _escape(ch: str) -> str:
    if ch == "\\":
        return "\\\\"
    if ch == "'":
        return "\\'"
    if ord(ch) < 0x20 or 0x7F <= ord(ch) <= 0xA0 or ch.isspace():
        return "\\u%04x" % ord(ch) if ch != " " else " "
    return ch


def literal(text: str) -> str:
    """A Python string as a Spark SQL string literal; control and space
    characters other than the plain space are written as ``\\uXXXX``."""
    return "'" + "".join(_escape(ch) for ch in text) + "'"


def in_list(values) -> str:
    """A parenthesised list of string literals for ``IN``."""
    return "(" + ", ".join(literal(v) for v in values) + ")"


def col(sql: str) -> Column:
    """The Column of a SQL expression."""
    return F.expr(sql)
