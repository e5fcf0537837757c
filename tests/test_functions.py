"""Column functions and generic operators."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    amount, clean_text, format_accounting, is_malformed, path_parts, previous_business_day,
)
from ledgerline.operators.summary import account_summary
from ledgerline.operators.transforms import drop_columns, insert_constant, keep_accounts, prefix_columns, stack


def test_previous_business_day(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-06", "2024-01-07", "2024-01-08"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = [r[0].isoformat() for r in df.select(previous_business_day("d")).collect()]
    assert got == ["2023-12-29", "2024-01-01", "2024-01-05", "2024-01-06", "2024-01-05"]


def test_accounting_format(spark):
    vals = ["1234567.891", "-1234.5", "0", "0.125", "999.995", "-0.004", None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in vals], "x decimal(24,6)")
    got = [r[0] for r in df.select(format_accounting("x")).collect()]
    assert got == ["1,234,567.89", "(1,234.50)", "0.00", "0.13", "1,000.00", "(0.00)", None]


def test_amount_text(spark):
    vals = ["1", "-1.5", "+2", "0.1234565", "1,234.50", "(1.50)", "1.", ".5", " 1", "N/A", "", None, "1e5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r[0], r[1]) for r in df.select(amount("v"), is_malformed("v")).collect()]
    assert got == [
        (D("1"), False), (D("-1.5"), False), (D("2"), False), (D("0.123457"), False),
        (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, False), (None, False), (None, False), (None, True),
    ]


def test_clean_text_keeps_case_and_blanks(spark):
    df = spark.createDataFrame([(" a01",), ("NULL",), ("A01 ",)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [" a01", None, "A01 "]


def test_path_parts(spark):
    paths = ["inbound/EAA/2024/EAA_DailyPL_20240105.csv", "inbound/EAA/2024/EAA_DailyPL_20240230.csv",
             "inbound/EAA/2024/EAA_Other_20240105.csv", "elsewhere/EAA_RealizedPL_20240105.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string").select(path_parts("p").alias("x")).select("x.*")
    got = [tuple(r) for r in df.collect()]
    assert got == [("EAA", "DailyPL", dt.date(2024, 1, 5)), (None, None, None), (None, None, None), (None, None, None)]


def test_drop_columns(spark):
    df = spark.createDataFrame([(1, 2)], "Cusip int, b int")
    assert drop_columns(df, ["CUSIP", "zzz"]).columns == ["Cusip", "b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zzz"], strict=True)


def test_keep_accounts_semi_join_does_not_duplicate(spark):
    df = spark.createDataFrame([("A01", 1), ("a01", 2), (None, 3)], "k string, v int")
    ids = spark.createDataFrame([("A01",), ("A01",)], "account string")
    assert [tuple(r) for r in keep_accounts(df, "k", ids).collect()] == [("A01", 1)]
    assert [tuple(r) for r in keep_accounts(df, "k", ["A01"]).collect()] == [("A01", 1)]


def test_prefix_insert_stack(spark):
    a = spark.createDataFrame([(1, 2)], "k int, x int")
    b = spark.createDataFrame([(3,)], "k int")
    assert prefix_columns(a, "P - ", exclude=["k"]).columns == ["k", "P - x"]
    assert insert_constant(a, 1, "spacer", "").columns == ["k", "spacer", "x"]
    assert [tuple(r) for r in stack([a, b]).orderBy("k").collect()] == [(1, 2), (3, None)]


def test_account_summary_total_equals_sum_of_accounts(spark):
    rows = [(f"A{i % 7}", D(i) / 3) for i in range(200)] + [(None, D(5))]
    df = spark.createDataFrame(rows, "k string, m decimal(24,6)")
    s = account_summary(df, "k", ["m"])
    accts = sum(r.m for r in s.where(~F.col("is_total")).collect())
    total = s.where("is_total").first().m
    assert accts == total
    assert s.where(F.col("k").isNull()).count() == 0


def test_delivery_lateness_against_brute_force(spark):
    import statistics

    from builders import FEED_FILES
    from ledgerline.plans.quality import delivery_lateness_by_entity

    # made-up deliveries: EAA lands 2h, 6h and 30h after close (the last file
    # twice), EBB once, 1h early
    rows = [
        (1, "inbound/EAA/2024/EAA_DailyPL_20240102.csv", dt.datetime(2024, 1, 3, 2), ["a"]),
        (2, "inbound/EAA/2024/EAA_DailyPL_20240103.csv", dt.datetime(2024, 1, 4, 6), ["a"]),
        (3, "inbound/EAA/2024/EAA_DailyPL_20240104.csv", dt.datetime(2024, 1, 6, 6), ["a"]),
        (4, "inbound/EAA/2024/EAA_DailyPL_20240104.csv", dt.datetime(2024, 1, 7, 9), ["a"]),
        (5, "inbound/EBB/2024/EBB_DailyPL_20240104.csv", dt.datetime(2024, 1, 4, 23), ["a"]),
        (6, "elsewhere/readme.txt", dt.datetime(2024, 1, 4, 23), ["a"]),
    ]
    out = {(r.entity, r.feed): r for r in delivery_lateness_by_entity(spark.createDataFrame(rows, FEED_FILES)).collect()}
    eaa = out[("EAA", "DailyPL")]
    assert (eaa.files, eaa.redelivered_files, eaa.max_hours_late) == (3, 1, 30.0)
    assert eaa.median_hours_late == statistics.median_low([2.0, 6.0, 30.0])
    ebb = out[("EBB", "DailyPL")]
    assert (ebb.files, ebb.redelivered_files, ebb.max_hours_late) == (1, 0, -1.0)
    assert len(out) == 2


def test_table_reports_reject_malformed_listed_amounts(spark):
    from ledgerline.plans.reports import position_report, realized_report

    # made-up lines: one listed account carries text that is not an amount
    lines = spark.createDataFrame(
        [("A01", "1,234.50", "1", "1"), ("X99", "(2.00)", "1", "1")],
        "Account string, TodayRealizedPL string, TodayCouponInterest string, TodayCouponPayment string",
    )
    assert realized_report(lines, ["X00"]).first().is_total  # unlisted bad text is never read
    # the error may reach Python converted or as the underlying Java error
    with pytest.raises(Exception, match="malformed amount in TodayRealizedPL"):
        realized_report(lines, ["A01"]).collect()
    rows = spark.createDataFrame(
        [("A01", "1", "#N/A", None, "2", "0", "1"), ("#REF!", "9", "9", "9", "9", "9", "9"), ("A01", "2", "1", "1", "N/A", "0", "1")],
        "Account string, PnL string, BondInterest string, PrinciplePayDown string, Premium string, BondCoupon string, UnRealizedPnL string",
    )
    got = [tuple(r) for r in position_report(rows).collect()]
    assert got == [("A01", False, D(3), D(1), D(1), D(2), D(0), D(2)), ("Total", True, D(3), D(1), D(1), D(2), D(0), D(2))]


def test_an_amount_ends_with_its_digits(spark):
    from ledgerline.functions.columns import is_malformed

    rows = spark.createDataFrame([("12.50",), ("12.50\n",)], "a string")
    assert [r[0] for r in rows.select(is_malformed("a")).collect()] == [False, True]
