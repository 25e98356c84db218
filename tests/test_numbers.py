"""Strict decimal parsing against a plain-Python reading of the same rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from anomark.functions.numbers import nan_to_null, plain_decimal

RULE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if RULE.fullmatch(t) else None


# Made-up voltage texts for the test: digits with signs, points, exponents,
# decimal commas, trailing letters, error codes and padding.
CHARS = st.sampled_from(list("0123456789") * 3 + list("+-.eE, dfxN/#") + ["ERR", "n/a", "NaN", "Infinity"])
TEXTS = st.lists(st.one_of(st.none(), st.lists(CHARS, max_size=8).map("".join)), min_size=20, max_size=60)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_plain_decimal_matches_rule(spark, texts):
    fixed = ["229.10", " 229.10 ", "229,10", "229.10d", "1f", "1d", "ERR#412", "", "n/a", ".5", "5.",
             "-1e-3", "+7E2", "NaN", "Infinity", "1e", "e5", "--1", None]
    rows = [(i, t) for i, t in enumerate(fixed + texts)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {r.i: r.v for r in df.select("i", plain_decimal(F.col("t")).alias("v")).collect()}
    for i, t in rows:
        want = expected(t)
        assert (got[i] is None and want is None) or got[i] == want, (t, got[i], want)


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r.y for r in df.select(nan_to_null(F.col("x")).alias("y")).collect()] == [None, 1.5, None]
