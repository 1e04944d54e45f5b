"""Coercion of mixed-type JSON values (one made-up value per row)."""

from __future__ import annotations

import pytest

from rowtide.functions import json as J

# JSON value -> (key form, lenient form, plain text, text with empty default)
TABLE = [
    ("12", 12, 12, "12", "12"),
    ('"12"', 12, 12, "12", "12"),
    ("12.9", 12, 12, "12.9", "12.9"),
    ('"12.9"', None, 12, "12.9", "12.9"),
    ('" 12 "', None, 12, " 12 ", " 12 "),
    ("true", None, 1, "true", "true"),
    ("false", None, 0, "false", "false"),
    ('"abc"', None, 0, "abc", "abc"),
    ("null", None, 0, "null", ""),
    ('{"a":1}', None, 0, "", ""),
    ("[1]", None, 0, "", ""),
    ('"-7"', -7, -7, "-7", "-7"),
    ('"+7"', 7, 7, "+7", "+7"),
    ("-0.5", 0, 0, "-0.5", "-0.5"),
    ("99999999999999999999", None, None, "99999999999999999999", "99999999999999999999"),
    ('"99999999999999999999"', None, None, "99999999999999999999", "99999999999999999999"),
    ('"12\\n"', None, 12, "12\n", "12\n"),
    ('""', None, 0, "", ""),
    ('"9223372036854775808.5"', None, None, "9223372036854775808.5", "9223372036854775808.5"),
    ('"9007199254740993.7"', None, 9007199254740993, "9007199254740993.7", "9007199254740993.7"),
    ('"-.5"', None, 0, "-.5", "-.5"),
    ('"1.5e3"', None, 1500, "1.5e3", "1.5e3"),
    ("1.0", 1, 1, "1", "1"),
    ("1e3", 1000, 1000, "1000", "1000"),
]


@pytest.fixture(scope="module")
def coerced(spark):
    df = spark.createDataFrame([(i, '{"x":' + t[0] + "}") for i, t in enumerate(TABLE)], "i int, j string")
    x = J.field_sql("parse_json(j)", "x")
    out = df.select("i", J.coerce_key(x).alias("k"), J.coerce_lenient(x).alias("l"),
                    J.text(x, "null").alias("p"), J.text(x, "").alias("d")).orderBy("i").collect()
    return [tuple(r)[1:] for r in out]


@pytest.mark.parametrize("i", range(len(TABLE)))
def test_coercion(coerced, i):
    assert coerced[i] == TABLE[i][1:]


def test_absent_field(spark):
    df = spark.createDataFrame([('{"y":1}',)], "j string")
    x = J.field_sql("parse_json(j)", "x")
    r = df.select(J.coerce_key(x), J.coerce_lenient(x), J.text(x), J.text_or_empty(x)).first()
    assert tuple(r) == (None, None, None, "")


def test_field_names_are_case_sensitive(spark):
    df = spark.createDataFrame([('{"id":1,"Id":2}',)], "j string")
    v = "parse_json(j)"
    r = df.select(J.coerce_key(J.field_sql(v, "id")), J.coerce_key(J.field_sql(v, "Id")), J.object_keys(v)).first()
    assert tuple(r) == (1, 2, ["Id", "id"])
