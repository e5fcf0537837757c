"""Delivery controls against rows worked out by hand.

All deliveries, accounts and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa

from builders import Feeds
from ledgerline import layout
from ledgerline.plans.quality import missing_feed_files, resend_restatements
from ledgerline.sources.feeds import current_of_feed

REALIZED = ["Account", "TodayRealizedPL", "TodayCouponInterest"]
DAILY = ["AccountNumber", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL"]


def deliveries():
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240104", REALIZED, [("A01", "(9.00)", "1"), ("A02", "2", "0"), ("A03", "4", "0")])
    f.deliver(2, "EAA", layout.REALIZED, "20240104", REALIZED, [("A01", "(1.50)", "1"), ("A04", "(1.50)", "1,000.00"), ("A02", "2.0", "0"), ("n/a", "8", "8")], dt.datetime(2024, 1, 6))
    f.deliver(3, "EBB", layout.DAILY, "20240104", DAILY, [("A01", "1", "N/A", "12 "), ("A02", None, "", "1e3")])
    f.deliver(4, "EBB", layout.REALIZED, "20240105", REALIZED, [("A01", "1", "1")])
    return f


def test_missing_files_are_those_of_any_entity_feed_and_date(spark):
    got = {(r.entity, r.feed, r.business_date.day, r.file_name) for r in missing_feed_files(deliveries().frames(spark)[0]).collect()}
    assert got == {
        ("EAA", "DailyPL", 4, "EAA_DailyPL_20240104.csv"),
        ("EBB", "RealizedPL", 4, "EBB_RealizedPL_20240104.csv"),
        ("EAA", "RealizedPL", 5, "EAA_RealizedPL_20240105.csv"),
        ("EAA", "DailyPL", 5, "EAA_DailyPL_20240105.csv"),
        ("EBB", "DailyPL", 5, "EBB_DailyPL_20240105.csv"),
    }


def test_restatements_show_changed_accounts_alone(spark):
    got = {tuple(r)[2:] for r in resend_restatements(*deliveries().frames(spark)).collect()}
    # A01's malformed amounts count 0 both times and A02's amount is the same; A03 went and A04 came
    assert got == {("A03", Decimal(4), None, Decimal(0), None), ("A04", None, Decimal(0), None, Decimal(0))}
