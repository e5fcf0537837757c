"""Securities behind book differences, unpaid coupons and the P&L trend, with
hand-computed results.  All accounts, securities and amounts are made up."""

from decimal import Decimal

from builders import Feeds, accounts
from ledgerline import layout
from ledgerline.plans import history, securities

REALIZED = ["Account", "CUSIP", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"]
DAILY = ["AccountNumber", "CUSIP", "TodayRealizedPL", "TodayCouponInterest"]


def test_breaks_that_cancel_out_within_an_account_are_found(spark):
    f = Feeds()
    f.deliver(1, "AAA", layout.REALIZED, "20240103", REALIZED, [("A1", "X", "10", "1", "0"), ("A1", "Y", "5", "1", "0"), ("A1", "NA", "2", "", "0")])
    f.deliver(2, "AAA", layout.DAILY, "20240103", DAILY, [("A1", "X", "5", "1"), ("A1", "Y", "10", "1"), ("A1", None, "2", None)])
    f.deliver(3, "BBB", layout.REALIZED, "20240103", REALIZED, [("A1", "X", "9", "0", "0")])
    f.deliver(4, "CCC", layout.REALIZED, "20240103", REALIZED, [("A1", "X", "1,000", "0", "0")])
    f.deliver(5, "CCC", layout.DAILY, "20240103", DAILY, [("A1", "X", "1", "0")])
    files, realized, daily = f.frames(spark)
    found = securities.security_breaks(files, realized, daily, accounts(spark, ["A1"]))
    assert {(r.entity, r.CUSIP, r.Difference_TodayRealizedPL) for r in found.rows.collect()} == {("AAA", "X", Decimal(5)), ("AAA", "Y", Decimal(-5))}
    assert {(r.entity, r.reason) for r in found.left_out.collect()} == {("BBB", "missing_file"), ("CCC", "malformed_amount")}


def test_coupon_is_unpaid_until_a_payment_follows(spark):
    f = Feeds()
    f.deliver(1, "AAA", layout.REALIZED, "20240103", REALIZED, [("A1", "X", "0", "7", "0"), ("A1", "Y", "0", "3", "0"), ("A1", "", "0", "1", "0")])
    f.deliver(2, "AAA", layout.REALIZED, "20240205", REALIZED, [("A1", "X", "0", "0", "7"), ("A1", "Y", "0", "2", "0")])
    f.deliver(3, "AAA", layout.REALIZED, "20240304", REALIZED, [("A1", "X", "0", "4", "0")])
    files, realized, _ = f.frames(spark)
    rows = securities.coupon_cash_vs_accrual(files, realized, accounts(spark, ["A1"])).orderBy("month").collect()
    assert [(r.month.month, *map(int, r[2:])) for r in rows] == [(1, 11, 0, 11, 1, 3), (2, 2, 7, -5, 1, 2), (3, 4, 0, 4, 1, 4)]


def test_trend_counts_dates_that_are_left_out(spark):
    f = Feeds()
    for n, (day, amount) in enumerate((("20240102", "1"), ("20240103", "1,0"), ("20240104", "4"))):
        f.deliver(n, "AAA", layout.REALIZED, day, REALIZED, [("A1", "X", amount, "0", "0"), ("A2", "X", "4", "0", "0")])
    files, realized, _ = f.frames(spark)
    rows = history.account_pl_trend(files, realized, accounts(spark, ["A1", "A2"])).where("Account = 'A1'").orderBy("business_date").collect()
    assert [(r.business_date.day, int(r.sum_5), r.dates_5, r.dates_20, r.day_rank) for r in rows] == [(2, 1, 1, 1, 2), (4, 5, 2, 2, 1)]
