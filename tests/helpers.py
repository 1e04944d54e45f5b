"""Helpers to compare Spark results with plain Python rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_micros(df: DataFrame) -> DataFrame:
    """Timestamps as integer microseconds, so rows compare exactly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def rows(df: DataFrame, columns=None) -> list[tuple]:
    """Sorted plain tuples of a DataFrame (timestamps in microseconds)."""
    d = as_micros(df)
    if columns is not None:
        d = d.select(*columns)
    out = [tuple(_plain(v) for v in r) for r in d.collect()]
    return sorted(out, key=repr)


def _plain(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort(items) -> list[tuple]:
    return sorted((tuple(x) for x in items), key=repr)
