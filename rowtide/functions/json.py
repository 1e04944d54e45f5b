"""Expressions over VARIANT values parsed from change-event JSON.

Change images are dynamic: the same field may arrive as a number, a numeric
string, a padded string, a boolean, JSON null or not at all, and names are
case-sensitive with hand-listed aliases. A ``from_json`` struct cannot hold
both ``id`` and ``Id``, so values are parsed once into VARIANT and read with
``try_variant_get``. Everything here is a built-in expression, so it stays in
whole-stage codegen and never leaves the JVM.

Inputs are SQL text (a column name or an expression) and every function
returns a Column built from one SQL expression: composing the text in
Python and parsing it once on the JVM keeps plan construction cheap.
Functions ending in ``_sql`` return the text itself, for composition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed integer: optional sign, then ASCII digits only.
_INT_RE = r"^[+-]?[0-9]+\z"
# A plain decimal, optionally with an exponent.
_NO_FRACTION = r"\.0(?=E|\z)"
_DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WS_EDGES = r"^\s+|\s+$"
_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def lit(s: str | None) -> str:
    """A SQL string literal."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _path(*names: str) -> str:
    out = "$"
    for n in names:
        out += "." + n if _IDENT.fullmatch(n) else "['" + n.replace("'", "\\'") + "']"
    return out


def field_sql(v: str, *names: str) -> str:
    """A (nested) field of VARIANT ``v``; NULL when absent or not an object."""
    return f"try_variant_get({v}, {lit(_path(*names))}, 'variant')"


def kind_sql(x: str) -> str:
    s = f"schema_of_variant({x})"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {s} = 'VOID' THEN 'null' "
        f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN startswith({s}, 'OBJECT') THEN 'object' WHEN startswith({s}, 'ARRAY') THEN 'array' "
        f"ELSE 'number' END"
    )


def is_object_sql(x: str) -> str:
    return f"coalesce(startswith(schema_of_variant({x}), 'OBJECT'), false)"


def present_sql(x: str, k: str | None = None) -> str:
    if k is not None:
        return f"coalesce({k} <> 'null', false)"
    return f"({x} IS NOT NULL AND NOT coalesce(is_variant_null({x}), true))"


def text_sql(x: str, null_text: str | None = "null", k: str | None = None) -> str:
    k = k or f"({kind_sql(x)})"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {k} = 'null' THEN {lit(null_text)} "
        f"WHEN {k} IN ('object', 'array') THEN '' "
        # A double is written with a fraction even where it has none.
        f"WHEN {k} = 'number' THEN regexp_replace(try_variant_get({x}, '$', 'string'), {lit(_NO_FRACTION)}, '') "
        f"ELSE try_variant_get({x}, '$', 'string') END"
    )


def text_or_empty_sql(x: str, k: str | None = None) -> str:
    return f"coalesce({text_sql(x, '', k)}, '')"


def coerce_key_sql(x: str, k: str | None = None) -> str:
    k = k or f"({kind_sql(x)})"
    s = f"try_variant_get({x}, '$', 'string')"
    return (
        f"CASE WHEN {k} = 'number' THEN try_variant_get({x}, '$', 'bigint') "
        f"WHEN {k} = 'string' AND {s} RLIKE {lit(_INT_RE)} THEN try_cast({s} AS BIGINT) END"
    )


def coerce_lenient_sql(x: str, k: str | None = None) -> str:
    k = k or f"({kind_sql(x)})"
    s = f"regexp_replace(try_variant_get({x}, '$', 'string'), {lit(_WS_EDGES)}, '')"
    # Exact beyond the precision of a double: the digits before the point, or a decimal for exponents.
    truncated = (
        f"CASE WHEN {s} RLIKE '[eE]' THEN try_cast(try_cast({s} AS DECIMAL(38, 18)) AS BIGINT) "
        f"ELSE try_cast(concat(regexp_extract({s}, '^[+-]?', 0), '0', regexp_extract({s}, '^[+-]?([0-9]*)', 1)) AS BIGINT) END"
    )
    as_text = (
        f"CASE WHEN {s} RLIKE {lit(_INT_RE)} THEN try_cast({s} AS BIGINT) "
        f"WHEN {s} RLIKE {lit(_DEC_RE)} THEN {truncated} ELSE CAST(0 AS BIGINT) END"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS BIGINT) "
        f"WHEN {k} = 'number' THEN try_variant_get({x}, '$', 'bigint') "
        f"WHEN {k} = 'string' THEN {as_text} "
        f"WHEN {k} = 'boolean' THEN CAST(try_variant_get({x}, '$', 'boolean') AS BIGINT) "
        f"ELSE CAST(0 AS BIGINT) END"
    )


# ---------------------------------------------------------------- Column API

def field(v: str, *names: str) -> Column:
    """A (nested) field as VARIANT; NULL when absent or not an object."""
    return F.expr(field_sql(v, *names))


def kind(x: str) -> Column:
    """JSON type of a VARIANT: number, string, boolean, null, object or array.

    NULL when the value is absent.
    """
    return F.expr(kind_sql(x))


def is_object(x: str) -> Column:
    """True when the VARIANT is a JSON object (never NULL)."""
    return F.expr(is_object_sql(x))


def present(x: str, k: str | None = None) -> Column:
    """True when the field exists and is not JSON null."""
    return F.expr(present_sql(x, k))


def text(x: str, null_text: str | None = "null", k: str | None = None) -> Column:
    """Render a JSON value as text.

    A string as is, a number as its JSON text, ``true``/``false``, an object or
    array as the empty text, and JSON null as ``null_text``. Absent gives NULL.
    """
    return F.expr(text_sql(x, null_text, k))


def text_or_empty(x: str, k: str | None = None) -> Column:
    """Text of a JSON value where JSON null, absence and containers give ``""``."""
    return F.expr(text_or_empty_sql(x, k))


def coerce_key(x: str, k: str | None = None) -> Column:
    """Strict key rule: a number truncated toward zero; text only when it is a
    plain signed integer within 64 bits; anything else NULL."""
    return F.expr(coerce_key_sql(x, k))


def coerce_lenient(x: str, k: str | None = None) -> Column:
    """Lenient id rule: numbers as in :func:`coerce_key`; text trimmed of white
    space, then an integer or a decimal truncated toward zero; ``true`` 1,
    ``false`` 0; anything else 0. Values beyond 64 bits give NULL. Absent
    gives NULL."""
    return F.expr(coerce_lenient_sql(x, k))


def object_keys_sql(v: str) -> str:
    return f"array_sort(map_keys(try_variant_get({v}, '$', 'map<string,variant>')))"


def object_keys(v: str) -> Column:
    """Distinct top-level field names of a JSON object, sorted by code point."""
    return F.expr(object_keys_sql(v))


# ---------------------------------------------------------------- staged fields

def staged_names(prefix: str, name: str) -> tuple[str, str]:
    """Column names of a field staged by :func:`with_fields` and of its kind.

    Names carry the field name in hex, because Spark resolves column names
    without regard to case while JSON field names are case-sensitive.
    """
    c = prefix + name.encode("utf-8").hex()
    return c, c + "__k"


def with_fields(df, src: str, names, prefix: str):
    """Add each top-level field of VARIANT column ``src`` and its JSON kind.

    Materialising the field and its kind once keeps later expressions small,
    so the projection stays within whole-stage code generation limits. The
    object is opened once, into ``<prefix>fields`` (NULL when it is no object):
    asking a VARIANT for a field that it lacks costs more than reading the rest.
    """
    names = list(dict.fromkeys(names))
    cols = {n: staged_names(prefix, n) for n in names}
    opened = prefix + "fields"
    df = df.selectExpr("*", f"try_variant_get({src}, '$', 'map<string,variant>') AS {opened}")
    df = df.selectExpr("*", *[f"try_element_at({opened}, {lit(n)}) AS {c}" for n, (c, _) in cols.items()])
    return df.selectExpr("*", *[f"{kind_sql(c)} AS {k}" for c, k in cols.values()])


def resolve_key_sql(prefix: str, aliases) -> tuple[str, str]:
    """First alias present and not JSON null, coerced by the strict key rule.

    Reads fields staged by :func:`with_fields` under ``prefix``. Returns
    ``(key, source)`` SQL. An unusable value gives 0 and later aliases are
    not tried; when no alias is present both are NULL.
    """
    key, source = [], []
    for name in aliases:
        f, k = staged_names(prefix, name)
        cond = present_sql(f, k)
        key.append(f"WHEN {cond} THEN coalesce({coerce_key_sql(f, k)}, CAST(0 AS BIGINT))")
        source.append(f"WHEN {cond} THEN {lit(name)}")
    return "CASE " + " ".join(key) + " END", "CASE " + " ".join(source) + " END"


def first_text_sql(prefix: str, aliases) -> str:
    """Name from the first spelling present and not null, else the last
    spelling's text; JSON null, absence and containers give ``""``."""
    names = list(aliases)
    parts = []
    for name in names[:-1]:
        f, k = staged_names(prefix, name)
        parts.append(f"WHEN {present_sql(f, k)} THEN {text_or_empty_sql(f, k)}")
    f, k = staged_names(prefix, names[-1])
    if not parts:
        return text_or_empty_sql(f, k)
    return "CASE " + " ".join(parts) + f" ELSE {text_or_empty_sql(f, k)} END"
