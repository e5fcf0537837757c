"""Worked examples of the desk's reports on small made-up feeds.

Run day Monday 2024-01-08, so every request reads the files of Friday
2024-01-05; entities EAA and EBB; the allow-list is A01 A02 A03 A04 A09 Zeta.
"""

from decimal import Decimal as D

import pytest

from builders import Feeds, accounts, runs
from ledgerline import layout
from ledgerline.plans import history
from pyspark.sql import functions as F

LISTED = ["A01", "A02", "A03", "A04", "A09", "Zeta"]
DAILY_HEADER = ["AccountNumber", "Currency", "TodayUnrealizedPL", "TodayRealizedPL", "TodayCouponInterest",
                "TodayTotalPL", "MTDUnrealizedPL", "MTDRealizedPL", "MTDCouponInterest", "MTDTotalPL"]


def golden_feeds():
    f = Feeds()
    # repeated line, missing values, a wrong-case key and a missing key
    f.deliver(1, "EAA", layout.REALIZED, "20240105",
              ["Account", "CUSIP", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"],
              [("A01", "000000001", "1000.25", "10.00", "5.00"),
               ("A01", "000000001", "1000.25", "10.00", "5.00"),
               ("A02", "000000002", "-1234.50", "N/A", None),
               ("A03", "000000003", "40.00", "4.00", "0"),
               ("a01", "000000004", "999.00", "9.00", "9.00"),
               (None, "000000005", "888.00", "8.00", "8.00")])
    # another column order, no TodayCouponPayment, an unlisted account
    f.deliver(2, "EBB", layout.REALIZED, "20240105",
              ["TodayCouponInterest", "Account", "TodayRealizedPL"],
              [("1.50", "A01", "-0.50"), ("2.00", "Zeta", "7.00"), ("3.00", "X99", "777.00")])
    f.deliver(3, "EAA", layout.DAILY, "20240105", DAILY_HEADER,
              [("A01", "USD", "100.00", "2000.50", "20.00", "2120.50", "300.00", "4000.00", "60.00", "4360.00"),
               ("A02", "USD", "-50.00", "-1200.00", "1.25", "-1248.75", "-80.00", "-1500.00", "5.00", "-1575.00")])
    f.deliver(4, "EBB", layout.DAILY, "20240105", DAILY_HEADER,
              [("A01", "EUR", "0", "-0.50", "1.50", "1.00", "10.00", "-1.00", "3.00", "12.00"),
               ("A04", "USD", "5.00", "60.00", "6.00", "71.00", "15.00", "90.00", "9.00", "114.00"),
               ("Zeta", "USD", None, "7.00", "2.00", "9.00", None, "7.00", "2.00", "9.00")])
    return f


def rows_of(df, run_id, key):
    return [tuple(r) for r in df.where(F.col("run_id") == run_id).orderBy("is_total", key).drop("run_id").collect()]


def test_history_matches_run_report(spark):
    feed_files, realized, daily = golden_feeds().frames(spark)
    h = history.realized_pl_history(feed_files, realized, accounts(spark, LISTED))
    total = h.rows.where("is_total").select(*layout.REALIZED_MEASURES).first()
    assert tuple(total) == (D("812.50"), D("27.50"), D("10.00"))
    assert h.left_out.count() == 0


def test_exact_decimals_reconcile_to_zero(spark):
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240105", ["Account", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"],
              [("A01", "0.1", "0", "0"), ("A01", "0.2", "0", "0")])
    f.deliver(2, "EAA", layout.DAILY, "20240105", ["AccountNumber", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL"],
              [("A01", "0.3", "0", "0")])
    ff, rl, dl = f.frames(spark)
    h = history.reconciliation_history(ff, rl, dl, accounts(spark, LISTED)).rows
    row = h.where(~F.col("is_total")).first()
    assert row.Difference_TodayRealizedPL == 0


def test_real_account_named_total_stays_an_account(spark):
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240105", ["Account", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"],
              [("Total", "5", "0", "0"), ("A01", "1", "0", "0")])
    f.deliver(2, "EAA", layout.DAILY, "20240105", ["AccountNumber", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL"],
              [("Total", "5", "0", "0")])
    ff, rl, dl = f.frames(spark)
    h = history.reconciliation_history(ff, rl, dl, accounts(spark, ["Total", "A01"])).rows
    got = sorted((r.Account, r.is_total, r.RealizedPL_TodayRealizedPL, r.DailyPL_TodayRealizedPL) for r in h.collect())
    assert got == [("A01", False, D(1), None), ("Total", False, D(5), D(5)), ("Total", True, D(6), D(5))]


def test_mtd_rollforward_against_brute_force(spark):
    import datetime as dt

    # made-up daily lines: A01 rolls forward, A02's MTD skips a day's P&L
    hdr = ["AccountNumber", "TodayUnrealizedPL", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL",
           "MTDUnrealizedPL", "MTDRealizedPL", "MTDCouponInterest", "MTDTotalPL"]
    days = ["20240102", "20240103", "20240104", "20240201"]
    lines = {
        "20240102": [("A01", "0", "1", "1", "0", "0", "1", "1", "0"), ("A02", "0", "5", "0", "0", "0", "5", "0", "0")],
        "20240103": [("A01", "0", "2", "1", "0", "0", "3", "2", "0")],
        "20240104": [("A01", "0", "3", "1", "0", "0", "6", "3", "0"), ("A02", "0", "1", "0", "0", "0", "1", "0", "0")],
        "20240201": [("A01", "0", "4", "0", "0", "0", "4", "0", "0")],
    }
    f = Feeds()
    for i, d in enumerate(days):
        f.deliver(i + 1, "EAA", layout.DAILY, d, hdr, lines[d])
    ff, _, dl = f.frames(spark)
    h = history.daily_mtd_history(ff, dl, accounts(spark, LISTED))
    got = {(r.business_date.isoformat(), r.AccountNumber): (r.expected_MTDRealizedPL, r.MTDRealizedPL_gap, r.rolls_forward)
           for r in history.mtd_rollforward_check(h.rows, h.left_out).collect()}
    # brute force: running sums per account and month over the lines above
    want = {}
    run = {}
    for d in days:
        for ln in lines[d]:
            key = (ln[0], d[:6])
            run[key] = run.get(key, 0) + D(ln[2])
            gap = D(ln[6]) - run[key]
            want[(dt.date(int(d[:4]), int(d[4:6]), int(d[6:])).isoformat(), ln[0])] = (run[key], gap, gap == 0)
    assert got == want
    # after a date that was left out the running sum is unknown
    lost = spark.createDataFrame([(dt.date(2024, 1, 3), "malformed_amount")], "business_date date, reason string")
    after = {(r.business_date.isoformat(), r.AccountNumber): r.rolls_forward for r in history.mtd_rollforward_check(h.rows, lost).collect()}
    assert after == {k: v[2] if k[0] < "2024-01-03" or k[0] > "2024-01-31" else None for k, v in want.items()}


def test_mtd_rollforward_restarts_after_a_left_out_date(spark):
    # made-up daily lines: the 3rd has malformed money; A02's MTD is wrong on the 8th, A01's never
    hdr = ["AccountNumber", "TodayUnrealizedPL", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL",
           "MTDUnrealizedPL", "MTDRealizedPL", "MTDCouponInterest", "MTDTotalPL"]
    line = lambda account, today, mtd: (account, "0", today, "0", "0", "0", mtd, "0", "0")
    f = Feeds()
    for i, (day, lines) in enumerate({
        "20240102": [line("A01", "1", "1"), line("A02", "1", "1")],
        "20240103": [line("A01", "(2.00)", "3"), line("A02", "1", "2")],
        "20240104": [line("A01", "3", "6")],
        "20240105": [line("A01", "4", "10"), line("A02", "5", "7")],
        "20240108": [line("A01", "5", "15"), line("A02", "1", "9")],
    }.items()):
        f.deliver(i + 1, "EAA", layout.DAILY, day, hdr, lines)
    ff, _, dl = f.frames(spark)
    h = history.daily_mtd_history(ff, dl, accounts(spark, LISTED))
    got = {(r.business_date.day, r.AccountNumber): (r.expected_MTDRealizedPL, r.rolls_forward)
           for r in history.mtd_rollforward_check(h.rows, h.left_out).collect()}
    assert got == {
        (2, "A01"): (1, True), (2, "A02"): (1, True), (4, "A01"): (None, None), (5, "A01"): (10, True),
        (5, "A02"): (None, None), (8, "A01"): (15, True), (8, "A02"): (8, False),
    }


def test_reconciliation_export_writes_one_csv_per_request(spark, tmp_path):
    import csv
    import glob

    from builders import accounts as acc_frame
    from ledgerline.plans import jobs
    from ledgerline.storage import stored_table, table_location

    feed_files, realized, daily = golden_feeds().frames(spark)
    folder = str(tmp_path / "tables")
    feed_files.write.parquet(f"{folder}/feed_files.parquet")
    realized.write.parquet(f"{folder}/realized_rows.parquet")
    daily.write.parquet(f"{folder}/daily_rows.parquet")
    acc_frame(spark, LISTED).write.parquet(f"{folder}/account_list.parquet")
    runs(spark, [(3, "reconcile", "2024-01-08", ["EAA", "EBB"], "core_pl"),
                 (4, "reconcile", "2024-01-09", ["EAA"], "core_pl")]).write.parquet(f"{folder}/report_runs.parquet")
    shown = jobs.reconciliation_export(spark, folder)
    assert shown.where("run_id = 3 AND is_total").first().Difference_TodayRealizedPL == "(54.50)"
    files = glob.glob(table_location(spark, folder, "reconciliation_export").removeprefix("file:") + "/*/*.csv")
    assert len(files) == 1  # run 4 fails (its file is missing) and exports nothing
    with open(files[0], newline="", encoding="utf-8") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["run_id", "Account", "is_total", "RealizedPL_TodayRealizedPL", "DailyPL_TodayRealizedPL",
                        "Difference_TodayRealizedPL", "spacer", "RealizedPL_TodayCouponInterest",
                        "DailyPL_TodayCouponInterest", "Difference_TodayCouponInterest"]
    assert [ln[1] for ln in lines[1:]] == ["A01", "A02", "A03", "A04", "Zeta", "Total"]
    assert lines[2][3:] == ["(1,234.50)", "(1,200.00)", "(34.50)", "", "0.00", "1.25", "(1.25)"]


def test_account_coverage_by_desk_against_brute_force(spark):
    from builders import ACCOUNTS
    from ledgerline.plans.quality import account_coverage_by_desk

    feed_files, realized, daily = golden_feeds().frames(spark)
    # made-up list: A01 under two desks, a repeated entry, a NULL desk, an idle account
    entries = [("core_pl", "A01", "rates"), ("core_pl", "A01", "credit"), ("core_pl", "A02", "rates"),
               ("core_pl", "A02", "rates"), ("core_pl", "A09", None), ("watch", "Zeta", "munis")]
    acc = spark.createDataFrame(entries, ACCOUNTS)
    got = {(r.list_name, r.desk): tuple(r)[2:] for r in account_coverage_by_desk(feed_files, realized, daily, acc).collect()}
    realized_lines = {"A01": 3, "A02": 1, "Zeta": 1}  # A01: two EAA copies + one EBB line
    daily_lines = {"A01": 2, "A02": 1, "Zeta": 1}
    want = {}
    for (lst, desk) in {(e[0], e[2]) for e in entries}:
        accts = sorted({e[1] for e in entries if (e[0], e[2]) == (lst, desk)})
        rl = [realized_lines.get(a, 0) for a in accts]
        dl = [daily_lines.get(a, 0) for a in accts]
        want[(lst, desk)] = (len(accts), sum(x > 0 for x in rl), sum(x > 0 for x in dl),
                             sum(x == 0 and y == 0 for x, y in zip(rl, dl)), sum(rl), sum(dl))
    assert got == want


def test_later_runs_drop_what_is_gone(spark, tmp_path):
    """A redelivery with malformed money takes its date out of the stored history and fails its requests."""
    from builders import accounts as acc_frame
    from ledgerline.plans import jobs
    from ledgerline.storage import stored_table, table_location

    hdr = ["Account", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"]
    folder = str(tmp_path / "tables")
    acc_frame(spark, LISTED).write.parquet(f"{folder}/account_list.parquet")
    runs(spark, [(1, "realized", "2024-01-04", ["EAA"], "core_pl")]).write.parquet(f"{folder}/report_runs.parquet")

    def after(*deliveries):
        f = Feeds()
        for i, (day, value) in enumerate(deliveries):
            f.deliver(i, "EAA", layout.REALIZED, day, hdr, [("A01", value, "0", "0")])
        files, realized, _ = f.frames(spark)
        files.write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
        realized.write.mode("overwrite").parquet(f"{folder}/realized_rows.parquet")
        f.frames(spark)[2].write.mode("overwrite").parquet(f"{folder}/daily_rows.parquet")
        days = {r.business_date.isoformat() for r in jobs.realized_pl_history(spark, folder).collect()}
        return days, jobs.realized_pl_report(spark, folder).count()

    assert after(("20240102", "1"), ("20240103", "2")) == ({"2024-01-02", "2024-01-03"}, 2)
    assert after(("20240102", "1"), ("20240103", "2"), ("20240103", "(2.00)")) == ({"2024-01-02"}, 0)
    left = stored_table(spark, table_location(spark, folder, "realized_pl_history_left_out")).collect()
    assert [(r.business_date.isoformat(), r.reason) for r in left] == [("2024-01-03", "malformed_amount")]
    assert jobs.realized_feed_typed(spark, folder).count() == 1
    kept = stored_table(spark, table_location(spark, folder, "realized_feed_typed_quarantine")).collect()
    assert [(r.Account, r.TodayRealizedPL) for r in kept] == [("A01", "(2.00)")]
