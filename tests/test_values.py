"""Cleaning and typing rules on built cells, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zonescore.functions import (
    city_or_default,
    clean_text,
    day_first_date,
    loose_number,
    plain_number,
    round2,
    title_case,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_numbers(spark):
    values = ["  87 ", "1e3", "-5", "5,733", "₹9,800", "inf", "1d", "NaN", "", None, "٥٠", "10-20", ".5", "5.", "1e999", "+2"]
    got = one_column(spark, values, plain_number)
    assert got == [87.0, 1000.0, -5.0, None, None, None, None, None, None, None, None, None, 0.5, 5.0, None, 2.0]


def test_loose_numbers(spark):
    values = ["₹9,800", "Rs. 5,000", "12/09/2022", "10-20", "", "-", "-.", ".", "1.2.3", "-7.5 sqft"]
    got = one_column(spark, values, loose_number)
    assert got == [9800.0, 0.5, 12092022.0, None, None, None, None, None, None, -7.5]


def test_city_defaults_keep_other_text_exactly(spark):
    values = [None, "", "NA", "None", "null", " Pune ", "pune", "Delhi NCR", " NA"]
    got = one_column(spark, values, city_or_default)
    assert got == ["default", "default", "default", "default", "default", " Pune ", "pune", "Delhi NCR", " NA"]


def test_day_first_dates(spark):
    values = [
        "2025-03-02", "2025-06-07 00:00:00", "8/1/2025", "15/9/2025", "07-06-24", "31/02/2025",
        "2025-13-40", "TBD", "", None, " 2024-09-12 ", "12/09-2022", "1/7/25",
    ]
    got = one_column(spark, values, day_first_date)
    assert got == [
        dt.date(2025, 3, 2), dt.date(2025, 6, 7), dt.date(2025, 1, 8), dt.date(2025, 9, 15),
        dt.date(2024, 6, 7), None, None, None, None, None, dt.date(2024, 9, 12), None, dt.date(2025, 7, 1),
    ]


def test_clean_text_collapses_unicode_spaces(spark):
    values = ["  a  b\t\nc  ", " x　y\u0085", ""]
    assert one_column(spark, values, clean_text) == ["a b c", "x y", ""]


def test_title_case_by_letter_runs(spark):
    values = ["12b o'neil", "press note-for delimitation", "WARD no 5"]
    assert one_column(spark, values, title_case) == ["12B O'Neil", "Press Note-For Delimitation", "Ward No 5"]


def test_round2_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    import numpy as np

    assert got == [float(np.round(v, 2)) for v in (0.125, 0.135, 2.675, -1.005)]
