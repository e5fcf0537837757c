"""Stored sums take new deliveries alone.  All accounts and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import Feeds, accounts
from ledgerline import layout
from ledgerline.plans import history, ledger
from ledgerline.storage import PartTable, work_folder
from support import canon_rows

HEADER = ["Account", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"]


def feeds(*more):
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240130", HEADER, [("A01", "1", "2", "3"), ("A02", "5", "NA", "0"), ("A01", "0.5", "0", "0")])
    f.deliver(2, "EAA", layout.REALIZED, "20240131", HEADER, [("A01", "7", "0", "0"), (None, "100", "0", "0")])
    for delivery in more:
        f.deliver(*delivery)
    return f


CORRECTION = (3, "EAA", layout.REALIZED, "20240130", HEADER, [("A01", "4", "2", "3")], dt.datetime(2024, 2, 9))


def test_a_second_run_reads_only_the_new_deliverys_lines(spark):
    table = PartTable(spark, work_folder(spark, "sums"))
    files, lines, _ = feeds().frames(spark)
    assert ledger.delivery_sums(table, files, lines, layout.REALIZED).count() == 3

    files, lines, _ = feeds(CORRECTION).frames(spark)
    # any use of an old delivery's line stops the job
    guarded = lines.withColumn("TodayRealizedPL", F.when(F.col("delivery_id") < 3, F.raise_error(F.lit("an old line was read"))).otherwise(F.col("TodayRealizedPL")))
    with pytest.raises(Exception, match="an old line was read"):
        ledger.sums_of_lines(guarded, layout.REALIZED).collect()
    sums = ledger.delivery_sums(table, files, guarded, layout.REALIZED)
    own = ledger.sums_of_lines(lines, layout.REALIZED)
    assert canon_rows(sums.select(own.columns).collect()) == canon_rows(own.collect())

    listed = accounts(spark, ["A01", "A02"])
    stored = history.realized_pl_history(files, sums, listed, summed=True)
    direct = history.realized_pl_history(files, lines, listed)
    assert canon_rows(stored.rows.collect()) == canon_rows(direct.rows.collect())

    newest = table.newest()
    ledger.delivery_sums(table, files, guarded, layout.REALIZED)
    assert table.newest() == newest  # nothing new, nothing written


def test_months_are_parts_and_other_input_starts_anew(spark):
    table = PartTable(spark, work_folder(spark, "sums"))
    for n in range(1, 4):
        f = Feeds()
        for k in range(1, n + 1):
            f.deliver(k, "EAA", layout.REALIZED, f"2024{k:02}15", HEADER, [("A01", str(k), "0", "0")])
        files, lines, _ = f.frames(spark)
        sums = ledger.delivery_sums(table, files, lines, layout.REALIZED)
        assert sorted(r.TodayRealizedPL for r in sums.collect()) == [D(k) for k in range(1, n + 1)]
        assert table.parts().keys() == {f"2024-{k:02}" for k in range(1, n + 1)}
    files, lines, _ = feeds().frames(spark)
    assert ledger.delivery_sums(table, files, lines, layout.REALIZED).count() == 3


def test_versions_and_closes(spark):
    files, lines, daily = feeds(CORRECTION).frames(spark)
    sums = {feed: ledger.delivery_sums(PartTable(spark, work_folder(spark, feed)), files, rows, feed) for feed, rows in ((layout.REALIZED, lines), (layout.DAILY, daily))}
    got = {(r.path[-12:-4], r.account, r.TodayRealizedPL, r.valid_to) for r in ledger.book_versions(files, sums).collect()}
    late = CORRECTION[-1]
    assert got == {("20240130", "A01", D("1.5"), late), ("20240130", "A02", D(5), late), ("20240130", "A01", D(4), None), ("20240131", "A01", D(7), None)}

    f = feeds(CORRECTION)
    f.deliver(4, "EAA", layout.REALIZED, "20240301", HEADER, [("A02", "(1)", "1", "0")])
    files, lines, _ = f.frames(spark)
    sums = ledger.delivery_sums(PartTable(spark, work_folder(spark, "closes")), files, lines, layout.REALIZED)
    closes, malformed = ledger.month_end_close(files, sums, accounts(spark, ["A01", "A02"]).select("account"))
    got = {(r.month.month, r.Account): (r.TodayRealizedPL, r.Adjustment_TodayRealizedPL) for r in closes.collect()}
    # the correction of January comes after its close on 6 February
    assert got == {
        (1, "A01"): (D("8.5"), 0), (1, "A02"): (5, 0), (1, "Total"): (D("13.5"), 0),
        (2, "A01"): (0, D("2.5")), (2, "A02"): (0, -5), (2, "Total"): (0, D("-2.5")),
        (3, "A01"): (0, 0), (3, "A02"): (0, 0), (3, "Total"): (0, 0),
    }
    assert [tuple(r) for r in malformed.collect()] == [(4, "A02", "TodayRealizedPL", 1)]
