"""Reference SQL: DuckDB statements that state what the jobs return, used to
test them on the same input tables.

Each ``sql/<name>.sql`` body selects from the common table expressions of
``sql/warehouse_prefix.sql`` (the cleaned exports and the star schema written
out in plain SQL). Repeated cleaning expressions are written once as
``{kind:arguments}`` placeholders and expanded here:

* ``{strip:x}``            x without leading or trailing Unicode white space
* ``{label:x}``            cleaned label of the raw text x
* ``{metric_keys:col:a}``  parsed value ``a_v`` and junk text ``a_j`` of col
* ``{finite:x}``           x with NaN and infinities replaced by 0
* ``{round:expr:d}``       expr rounded half away from zero to d decimals
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_MISSING = "('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>')"
_SPACE = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"
_NUMBER = r"[+-]?((([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?|(?i:inf|infinity))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {_MISSING})"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def _label(x: str) -> str:
    t = _title(_strip(x))
    return f"(CASE WHEN {x} IS NULL OR {t} IN ('Nan', 'None', 'Null', '', 'Na', 'N/A') THEN 'Unknown' ELSE {t} END)"


def _metric_keys(col: str, alias: str) -> str:
    s = _strip(col)
    ok = f"regexp_full_match({s}, '{_NUMBER}')"
    value = f"CASE WHEN {_missing(col)} THEN NULL WHEN {ok} THEN TRY_CAST({s} AS DOUBLE) + 0.0 END"
    junk = f"CASE WHEN NOT {_missing(col)} AND NOT coalesce({ok}, false) THEN {col} END"
    return f"{value} AS {alias}_v, {junk} AS {alias}_j"


def _finite(x: str) -> str:
    return f"(CASE WHEN isinf({x}) OR isnan({x}) THEN 0.0 ELSE {x} END)"


def _round(arg: str) -> str:
    expr, digits = arg.rsplit(":", 1)
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


_EXPANDERS = {
    "strip": _strip,
    "label": _label,
    "metric_keys": lambda a: _metric_keys(*a.split(":")),
    "finite": _finite,
    "round": _round,
}

_PLACEHOLDER = re.compile(r"\{(strip|label|metric_keys|finite|round):((?:[^{}]|\{[^{}]*\})*)\}")


def expand(text: str) -> str:
    """Expand the placeholders of a SQL template (innermost first)."""
    while True:
        new = _PLACEHOLDER.sub(lambda m: _EXPANDERS[m.group(1)](expand(m.group(2))), text)
        if new == text:
            return new
        text = new


def _read(name: str) -> str:
    return resources.files("adlytics.plans").joinpath("sql", f"{name}.sql").read_text()


@cache
def statement(name: str) -> str:
    """The full DuckDB statement of one query: prefix plus body."""
    return expand(_read("warehouse_prefix") + "\n" + _read(name))


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("adlytics.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "warehouse_prefix.sql")
