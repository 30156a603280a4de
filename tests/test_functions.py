"""Column expressions: dates, keys, code ranges, flags and hashed splits."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from quarry.functions import (dashed_md5, encode_binary, hash_split, hash_unit_interval, map_code_ranges,
                              month_bucket, not_exactly, parse_date, surrogate_key, threshold)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_day_first_dates_use_the_two_digit_pivot(spark):
    rows = spark.createDataFrame([("5/3/68",), ("5/3/69",), ("31/02/21",), ("junk",), (" 5/3/21",), ("",)], "v string")
    got = [r[0] for r in rows.select(parse_date(F.col("v"), "d/M/yy")).collect()]
    assert got == [dt.datetime(2068, 3, 5), dt.datetime(1969, 3, 5), None, None, None, None]


def test_iso_dates_are_strict(spark):
    rows = spark.createDataFrame([("2021-2-3",), ("2019-13-45",), (" 2021-07-04",), ("N/A",), (None,)], "v string")
    got = [r[0] for r in rows.select(parse_date(F.col("v"), "yyyy-M-d")).collect()]
    assert got == [dt.datetime(2021, 2, 3), None, None, None, None]


def test_month_bucket(spark):
    got = _one(spark, month_bucket, dt.datetime(2021, 7, 19, 13, 0), "v timestamp_ntz")
    assert got == dt.date(2021, 7, 1)


def test_surrogate_key_matches_md5_and_skips_nulls(spark):
    df = spark.createDataFrame([("s1", None, None), ("a", None, "b")], "a string, b string, c string")
    got = [r[0] for r in df.select(surrogate_key("a", "b", "c")).collect()]
    assert got[0] == "8ddf8780-39b7-0767-c4a5-bcf4f0c4f65e"
    h = hashlib.md5(b"a_b").hexdigest()
    assert got[1] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_surrogate_key_of_all_nulls_is_random(spark):
    df = spark.createDataFrame([(None,), (None,)], "a string")
    keys = [r[0] for r in df.select(surrogate_key("a")).collect()]
    assert len(set(keys)) == 2 and all(len(k) == 36 for k in keys)


def test_dashed_md5(spark):
    assert _one(spark, dashed_md5, "s1") == "8ddf8780-39b7-0767-c4a5-bcf4f0c4f65e"


def test_icd9_chapters(spark):
    codes = ["250.83", "139", "139.5", "V57", "E888", "?", None, "800", "279.4", "1"]
    df = spark.createDataFrame([(c,) for c in codes], "v string")
    got = [r[0] for r in df.select(map_code_ranges(F.col("v"))).collect()]
    assert got == [3, 1, 0, 18, 19, 0, 0, 17, 0, 1]


def test_flags_and_thresholds(spark):
    df = spark.createDataFrame([("Yes", 0.5), ("No", 0.51), (None, 0.2), ("Maybe", None)], "v string, s double")
    rows = df.select(encode_binary(F.col("v")).alias("yn"), encode_binary(F.col("v"), "Yes", None).alias("y"),
                     not_exactly(F.col("v"), "No").alias("nn"), threshold(F.col("s")).alias("t")).collect()
    assert [r["yn"] for r in rows] == [1, 0, None, None]
    assert [r["y"] for r in rows] == [1, 0, 0, 0]
    assert [r["nn"] for r in rows] == [1, 0, 1, 1]
    assert [r["t"] for r in rows] == [0, 1, 0, 0]


def test_hash_split_matches_python_md5(spark):
    ids = [2000000000013, 5, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = df.select(hash_unit_interval(42, F.col("id")).alias("u"), hash_split(42, F.col("id"), 0.2).alias("s")).collect()
    for i, r in zip(ids, got):
        u = int(hashlib.md5(f"42_{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert abs(r["u"] - u) < 1e-15
        assert r["s"] == ("test" if u < 0.2 else "train")
