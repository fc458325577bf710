"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from deskline.functions.hashing import split_label
from deskline.functions.numbers import clean_currency, parse_count, parse_number
from deskline.functions.timestamps import parse_created
from deskline.operators.cleaning import fill_missing


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_clean_currency_examples(spark):
    cases = {
        "$4,525": 4525.0, "-$5.50": -5.5, "1e3": 1000.0, " $ 40 ": 40.0, "703.62": 703.62,
        "$1,234.50": 1234.5, "(7)": 0.0, "5d": 0.0, "1_000": 0.0, "nan": 0.0, "inf": 0.0,
        "pending": 0.0, "USD 300": 0.0, "N/A": 0.0, "": 0.0, None: 0.0, "\t12\n": 12.0,
    }
    rows = _one_col(spark, list(cases)).select("v", clean_currency(F.col("v")).alias("a")).collect()
    assert {r.v: r.a for r in rows} == cases


def test_parse_number_and_count(spark):
    rows = _one_col(spark, ["2.9", "-2.9", "1,200", "2147483648", "2147483647", "12.0", "many", "-1", "", None,
                            ".5", "5.", "+3"]) \
        .select("v", parse_number(F.col("v")).alias("d"), parse_count(F.col("v")).alias("i")).collect()
    got = {r.v: (r.d, r.i) for r in rows}
    assert got["2.9"] == (2.9, 2)
    assert got["-2.9"] == (-2.9, -2)
    assert got["1,200"] == (None, None)
    assert got["2147483648"] == (2147483648.0, None)
    assert got["2147483647"][1] == 2147483647
    assert got["12.0"] == (12.0, 12)
    assert got["many"] == (None, None)
    assert got["-1"] == (-1.0, -1)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got[".5"] == (0.5, 0) and got["5."] == (5.0, 5) and got["+3"] == (3.0, 3)


def test_parse_created_shapes(spark):
    cases = {
        "2024-01-02": dt.datetime(2024, 1, 2),
        "2025-06-21T23:48:31": dt.datetime(2025, 6, 21, 23, 48, 31),
        "2025-03-22 12:14:32": dt.datetime(2025, 3, 22, 12, 14, 32),
        " 2025-06-19   ": dt.datetime(2025, 6, 19),
        "06/12/2026 00:49": dt.datetime(2026, 6, 12, 0, 49),
        "2025-02-30": None, "31/02/2025 10:00": None, "45678.41667": None, "not a date": None,
        "N/A": None, "": None, None: None, "2025-01-01 24:00:00": None, "2025-1-2": None,
    }
    rows = _one_col(spark, list(cases)).select("v", parse_created(F.col("v")).alias("t")).collect()
    got = {r.v: r.t for r in rows}
    for raw, want in cases.items():
        have = got[raw]
        if want is None:
            assert have is None, raw
        else:
            assert have.replace(tzinfo=None) == want, raw


def test_fill_missing_by_type(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None), ("x", 1.5, 3, dt.datetime(2025, 1, 1)), ("", None, None, None)],
        "number string, resolution_time_hours double, affected_customers int, sys_created_on timestamp")
    rows = fill_missing(df).collect()
    assert rows[0].number == "Unknown" and rows[0].resolution_time_hours == 0.0
    assert rows[0].affected_customers == 0 and rows[0].sys_created_on is None
    assert rows[1].number == "x" and rows[1].resolution_time_hours == 1.5
    assert rows[2].number == ""


def test_tokenizer_examples(spark):
    df = _one_col(spark, [" a", "", "Hi, there.", "a  b\t", "A B"])
    rows = Tokenizer(inputCol="v", outputCol="w").transform(df).collect()
    got = {r.v: r.w for r in rows}
    assert got[" a"] == ["", "a"]
    assert got[""] == [""]
    assert got["Hi, there."] == ["hi,", "there."]
    assert got["a  b\t"] == ["a", "", "b"]
    assert got["A B"] == ["a b"]


def test_split_rule_is_md5_of_seed_and_number(spark):
    import hashlib
    nums = ["INC0000000006", "INC0000000001", "X", ""]
    rows = _one_col(spark, nums).select("v", split_label(F.col("v"), 42).alias("s")).collect()
    for r in rows:
        h = int(hashlib.md5(f"42:{r.v}".encode()).hexdigest()[:8], 16)
        assert r.s == ("train" if h % 100 < 80 else "test")
