"""Severity bounds, key eligibility, exact sums and file-name times."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakerecon.functions.columns import change_file_name_at, change_file_time, change_file_timestamp, count_severity, sum_severity
from lakerecon.operators.ledger import table_metrics
from lakerecon.sources.images import key_is_checkable


@pytest.mark.parametrize(
    "diff,want",
    [(0, "OK"), (1, "LOW"), (-1, "LOW"), (10, "LOW"), (-10, "LOW"), (11, "MEDIUM"), (-30, "MEDIUM"), (31, "HIGH"), (-31, "HIGH")],
)
def test_count_severity(spark, diff, want):
    assert spark.range(1).select(count_severity(F.lit(diff))).first()[0] == want


@pytest.mark.parametrize("row,dist,want", [("HIGH", "LOW", "LOW"), ("MEDIUM", "HIGH", "MEDIUM"), ("OK", "OK", "HIGH")])
def test_graded_sum_severity(spark, row, dist, want):
    c = sum_severity(F.lit(5), F.lit(row), F.lit(dist), graded=True)
    assert spark.range(1).select(c).first()[0] == want
    assert spark.range(1).select(sum_severity(F.lit(5))).first()[0] == "HIGH"
    assert spark.range(1).select(sum_severity(F.lit(0), F.lit(row), F.lit(dist), graded=True)).first()[0] == "OK"


@pytest.mark.parametrize(
    "key,keyed,table,excluded,want",
    [
        ("ITEM_ID", None, "T", (), True),
        ("ITEM_IDX", None, "T", (), True),
        ("item_id", None, "T", (), False),
        ("ID", None, "T", (), False),
        ("ITEM_CODE", None, "T", (), False),
        (None, None, "T", (), False),
        ("ITEM_ID", None, "T", ("T",), False),
        ("ITEM_ID", False, "T", (), False),
        (None, True, "T", (), True),
    ],
)
def test_key_is_checkable(key, keyed, table, excluded, want):
    assert key_is_checkable(key, keyed, table, excluded) is want


def test_key_sum_beyond_64_bits(spark):
    big = 9223372036854775807
    src = spark.createDataFrame([("S", big), ("S", 1)], "schema_name string, K_ID bigint")
    snap = spark.createDataFrame([("S", big, "L", 1), ("S", 1, "L", 2)], "schema_name string, K_ID bigint, file_name string, line_no bigint")
    chg = spark.createDataFrame([], "schema_name string, file_name string, line_no bigint, op string, K_ID bigint")
    r = table_metrics(src, snap, chg, "K_ID", True).first()
    assert r.key_sum == Decimal(9223372036854775808)
    assert r.source_key_sum == Decimal(9223372036854775808)


def test_file_name_time(spark):
    df = spark.createDataFrame([("20180101-060000123.csv",), ("LOAD00000001.csv",)], "file_name string")
    out = df.select(change_file_timestamp("file_name").alias("ts"), change_file_time("file_name").alias("t")).collect()
    assert out[0].ts == "20180101060000123"
    assert str(out[0].t) == "2018-01-01 06:00:00.123000"
    assert out[1].t is None
    assert change_file_name_at("2019-01-01 00:00:00") == "20190101-000000000.csv"


def test_file_times_and_lags_ignore_session_time_zone(spark):
    from lakerecon.operators.profile import lag_micros

    # Midnight 2018-11-04 does not exist in Sao Paulo local time (daylight saving starts).
    df = spark.createDataFrame([("20181104-000000000.csv", "2018-11-03 23:30:00.5")], "file_name string, m string")
    old = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for tz in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            t = change_file_time("file_name")
            r = df.select(t.cast("string").alias("t"), lag_micros(t, F.col("m").cast("timestamp_ntz")).alias("lag")).first()
            out.append((r.t, r.lag))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1] == ("2018-11-04 00:00:00", 1_799_500_000)
