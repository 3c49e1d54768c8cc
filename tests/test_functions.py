"""Cleansing rules and aggregates on small hand-made frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from propflow.functions import cleanse as C
from propflow.functions.aggregates import avg_int


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_map_values_fixes_typos_and_keeps_other_values(spark):
    df = one_col(spark, ["Apartmnt", " vlla ", "AVAILBLE", "Studio ", "penthouse", None])
    assert col_values(df, C.clean_property_type("v")) == [
        "Apartment", "Villa", "Apartment", "Studio", "penthouse", None]


def test_status_and_payment_method(spark):
    df = one_col(spark, ["SOLD", " sold", "Availble", "Rented", None])
    assert col_values(df, C.clean_status("v")) == ["Sold", "Sold", "Available", "Rented", None]
    pay = one_col(spark, ["bank transfer", "Instalment", " CASH ", None])
    assert col_values(pay, C.clean_payment_method("v")) == ["Bank Transfer", "Installment", "CASH", None]


def test_parse_flag_spellings(spark):
    df = one_col(spark, ["Y", "Yes", "yes", "1", "TRUE", "true", " y ", "N", "No", "0", "FALSE", "n", "", None])
    assert col_values(df, C.parse_flag("v")) == [True] * 7 + [False] * 7


def test_phone_sentinel(spark):
    df = one_col(spark, ["N/A", " N/A ", "", None, "+123", "n/a"])
    assert col_values(df, C.blank_sentinel("v")) == ["", "", "", "", "+123", "n/a"]


def test_lenient_numbers(spark):
    df = one_col(spark, ["12", " -3.5 ", "NaN", "Infinity", "2.5%", "TBD", "", None, "1e3", "7."])
    assert col_values(df, C.lenient_number("v")) == [12.0, -3.5, None, None, None, None, None, None,
                                                     None, None]


def test_lenient_dates(spark):
    df = one_col(spark, ["2024-01-05", " 2024/1/5 ", "2024-01-05 10:30:00", "2023-02-31",
                         "25/12/2025", "garbled", None, "2024-13-01"])
    assert col_values(df, C.parse_date_lenient("v")) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_positional_dates_and_failure(spark):
    df = one_col(spark, ["2024/01/05", "2024-01-05 00:00:00", None])
    assert col_values(df, C.parse_date_positional("v", "t")) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(1900, 1, 1)]
    bad = one_col(spark, ["20/11/2023"])
    with pytest.raises(PySparkException):
        bad.select(C.parse_date_positional("v", "t")).collect()


def test_strict_whole_number(spark):
    df = one_col(spark, [" 42 ", "", None, "-7"])
    assert col_values(df, C.strict_whole_number("v", "t")) == [42, None, None, -7]
    with pytest.raises(PySparkException):
        one_col(spark, ["4x"]).select(C.strict_whole_number("v", "t")).collect()


def test_country_names_and_regions_are_exact(spark):
    df = one_col(spark, ["US", "UK", "UAE", "SA", "EG", "CA", "us", None])
    assert col_values(df, C.country_name("v")) == [
        "United States", "United Kingdom", "UAE", "Saudi Arabia", "Egypt", "Unknown", "Unknown", "Unknown"]
    assert col_values(df, C.region("v")) == [
        "North America", "Europe", "Middle East", "Middle East", "Middle East", "Unknown", "Unknown",
        "Unknown"]


def test_price_per_sqm_rounds_half_up_in_decimal(spark):
    df = spark.createDataFrame([(1.005, 1.0), (100.0, 3.0), (5.0, 0.0), (5.0, None), (2.675, 1.0)],
                               "p double, s double")
    assert col_values(df, C.price_per_sqm("p", "s")) == [1.01, 33.33, 0.0, 0.0, 2.68]


def test_avg_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", -7), ("a", 0), ("b", 5), ("b", 6), ("c", None)], "g string, d int")
    got = {r.g: r.a for r in df.groupBy("g").agg(avg_int("d").alias("a")).collect()}
    assert got == {"a": -3, "b": 5, "c": None}


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 9),)], "d date")
    assert col_values(df, C.date_key(F.col("d"))) == [20210309]
