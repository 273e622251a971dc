"""Column helpers: money cleaning, lenient and strict casts, hashing, rounding."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from skyvault.functions import (clean_amount, hash_diff, hash_key, hash_link, lenient_date, lenient_int,
                                lenient_timestamp, rnd, strict_int)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1 310", 1310.0), ("34,43", 34.43), ("$153.40", 153.4), (" 1 234 ", 1234.0), ("1,234.50", None),
    ("N/A", None), ("n/a", None), ("-", None), ("", None), (None, None), ("1 234,5", 1234.5),
    ("1,234", 1.234), ("-12.5", -12.5), ("1e3", 1000.0), ("1d", None),
])
def test_clean_amount(spark, text, expected):
    assert _one(spark, clean_amount, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024/11/05", dt.date(2024, 11, 5)), ("2024-11-05", dt.date(2024, 11, 5)), ("2025", None),
    ("22/02/2024", None), ("2025-02-30", None), ("unknown", None), ("", None), (None, None),
])
def test_lenient_date(spark, text, expected):
    assert _one(spark, lenient_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-06-12T18:45:00", dt.datetime(2024, 6, 12, 18, 45)), ("2024-06-12 18:45:00", dt.datetime(2024, 6, 12, 18, 45)),
    ("TBD", None), ("25:61", None), ("2024-13-01 00:00:00", None), ("", None),
])
def test_lenient_timestamp(spark, text, expected):
    assert _one(spark, lenient_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [("12", 12), ("1.5", 2), ("-1.5", -2), ("2.4", 2), ("N/A", None),
                                           ("two", None), ("", None)])
def test_lenient_int(spark, text, expected):
    assert _one(spark, lenient_int, text) == expected


def test_strict_int_fails_on_junk(spark):
    assert _one(spark, strict_int, " 42 ") == 42
    assert _one(spark, strict_int, None) is None
    with pytest.raises(Exception):
        _one(spark, strict_int, "1.5")


def test_hash_key_normalises(spark):
    df = spark.createDataFrame([(" r001 ",), ("R001",), (None,), ("unknown",)], "k string")
    got = [r["h"] for r in df.select(hash_key("k").alias("h")).collect()]
    assert got[0] == got[1] == hashlib.sha256(b"R001").hexdigest()
    assert got[2] == got[3] == hashlib.sha256(b"UNKNOWN").hexdigest()


def test_hash_link_and_diff(spark):
    df = spark.createDataFrame([("b1", None, "f1", "1", "23"), ("b1", None, "f1", "12", "3")],
                               "b string, c string, f string, x string, y string")
    rows = df.select(hash_link("b", "c", "f").alias("l"), hash_diff("x", "y").alias("d")).collect()
    assert rows[0]["l"] == hashlib.sha256(b"B1||UNKNOWN||F1").hexdigest()
    # Values that concatenate alike collide, by design.
    assert rows[0]["d"] == rows[1]["d"] == hashlib.sha256(b"123").hexdigest()


def test_round_half_away_on_stored_value(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,)], "v double")
    got = [r["r"] for r in df.select(rnd("v", 2).alias("r")).collect()]
    assert got == [1.0, 2.5, -2.5, 0.13]
    assert [r["r"] for r in df.select(rnd("v", 0).alias("r")).collect()] == [1.0, 3.0, -3.0, 0.0]
