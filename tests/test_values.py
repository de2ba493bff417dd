"""Text parsing rules: numbers, strict timestamps, value classes and content patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from assay.functions import patterns
from assay.functions.values import num, strict_timestamp, value_class


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_num_reads_decimal_literals_only(spark):
    values = ["12", " -3.5 ", "0E-19", "+.5", "1.", "1e3", "", "NaN", "1,250.00", "abc", None, "--1", "1e"]
    assert _one(spark, values, num) == [12.0, -3.5, 0.0, 0.5, 1.0, 1000.0, None, None, None, None, None, None, None]


def test_strict_timestamp_accepts_only_millis_with_numeric_offset(spark):
    values = ["2026-03-02T10:00:00.123+0000", "2026-03-02T10:00:00.123+0800", "2026-03-02T10:00:00.123Z",
              "2026-03-02", "2026-13-02T10:00:00.123+0000", "2026-03-02T10:00:00.123+0000 (retry)", "", None]
    got = _one(spark, values, strict_timestamp)
    assert got[0] == dt.datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert got[1] == dt.datetime(2026, 3, 2, 2, 0, 0, 123000)
    assert got[2:] == [None] * 6


def test_value_classes(spark):
    values = [None, "12", "-7", "1.5", ".5", "3.", "true", "false", "True", "0E-19", "NaN", "", " 1"]
    assert _one(spark, values, value_class) == [
        "Unknown", "Integral", "Integral", "Fractional", "Fractional", "Fractional", "Boolean", "Boolean",
        "String", "String", "String", "String", "String"]


def test_content_patterns(spark):
    # Invented identifiers, made up for this test only.
    cases = {
        patterns.CREDIT_CARD: [("card 4111 1111 1111 1111 end", True), ("5500-0000-0000-0004", True),
                               ("3782 822463 10005", True), ("41111111111111112", False), ("1234", False)],
        patterns.EMAIL: [("mail jane.doe+x@example.co please", True), ("no at sign", False), ("a@b", False)],
        patterns.URL: [("see HTTPS://x.org", True), ("ftp://files", True), ("http:// nothing", False)],
        patterns.SSN: [("ssn 123-45-6789", True), ("000-12-3456", False), ("666-12-3456", False),
                       ("912-12-3456", False), ("123-00-4567", False), ("123-45-0000", False),
                       ("1123-45-6789", False)],
    }
    for pattern, rows in cases.items():
        got = _one(spark, [t for t, _ in rows], lambda c: patterns.contains_match(c, pattern))
        assert got == [want for _, want in rows], pattern
