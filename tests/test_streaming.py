"""Delivery streams and the backfill survive a stop and restart and end
equal to the batch jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import FEED_FILES, Feeds, accounts, rows_schema, runs
from support import canon_rows
from ledgerline import layout
from ledgerline.plans import history
from ledgerline.plans.backfill import backfill_reconciliation, backfilled
from ledgerline.storage import PartTable, stored_table
from ledgerline.streaming.feeds import Staging, _touched_dates, realized_feed_stream, reconciliation_stream
from ledgerline.streaming.runs import report_run_stream, served_runs

HDR = ["Account", "TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment"]
DHDR = ["AccountNumber", "TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL"]


def feeds():
    # made-up deliveries: a redelivery of one path, a repeated line, both feeds
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240104", HDR, [("A01", "1", "1", "0"), ("A02", "2", "0", "0")], dt.datetime(2024, 1, 4, 20))
    f.deliver(2, "EAA", layout.REALIZED, "20240104", HDR, [("A01", "5", "1", "0")], dt.datetime(2024, 1, 5, 9))
    f.deliver(3, "EAA", layout.REALIZED, "20240105", HDR, [("A01", "7", "1", "0"), ("A01", "7", "1", "0")], dt.datetime(2024, 1, 5, 20))
    f.deliver(4, "EAA", layout.DAILY, "20240104", DHDR, [("A01", "5", "1", "0")], dt.datetime(2024, 1, 4, 21))
    f.deliver(5, "EAA", layout.DAILY, "20240105", DHDR, [("A01", "6", "1", "0")], dt.datetime(2024, 1, 5, 21))
    return f


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_realized_stream_quarantines_malformed_lines(spark):
    # made-up deliveries: the malformed line of the 4th is corrected by a redelivery, that of the 5th is not
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240104", HDR, [("A01", "(1.00)", "1", "0")], dt.datetime(2024, 1, 4, 20))
    f.deliver(2, "EAA", layout.REALIZED, "20240105", HDR, [("A01", "(2.00)", "1", "0"), ("A02", "2", "1", "0")])
    f.deliver(3, "EAA", layout.REALIZED, "20240104", HDR, [("A01", "-1", "1", "0")], dt.datetime(2024, 1, 5, 9))
    base = tempfile.mkdtemp(prefix="stream-")
    cat, lines, table = f"{base}/catalog", f"{base}/lines", f"{base}/table"
    rs = rows_schema(layout.REALIZED)
    seen = []
    for ids in ({1, 2}, {3}):
        land(spark, cat, [x for x in f.files if x[0] in ids], FEED_FILES)
        land(spark, lines, [r for r in f.lines[layout.REALIZED] if r[0] in ids], rs)
        realized_feed_stream(spark, cat, lines, table, f"{base}/ckpt", FEED_FILES, rs)
        seen.append(sorted((r.delivery_id, r.TodayRealizedPL) for r in stored_table(spark, f"{table}__quarantine").collect()))
    assert seen == [[(1, "(1.00)"), (2, "(2.00)")], [(2, "(2.00)")]]


def test_reconciliation_stream_matches_history(spark):
    f = feeds()
    base = tempfile.mkdtemp(prefix="recon-stream-")
    folders = {k: f"{base}/{k}" for k in ("catalog", "realized", "daily")}
    rs, ds = rows_schema(layout.REALIZED), rows_schema(layout.DAILY)
    acc = accounts(spark, ["A01", "A02"])
    run = lambda: reconciliation_stream(spark, folders["catalog"], folders["realized"], folders["daily"], acc,
                                        f"{base}/table", f"{base}/ckpt", FEED_FILES, rs, ds)
    for ids in ({1, 4}, {2, 3, 5}):
        land(spark, folders["catalog"], [x for x in f.files if x[0] in ids], FEED_FILES)
        land(spark, folders["realized"], [r for r in f.lines[layout.REALIZED] if r[0] in ids], rs)
        land(spark, folders["daily"], [r for r in f.lines[layout.DAILY] if r[0] in ids], ds)
        run()
    ff, rl, dl = f.frames(spark)
    want = history.reconciliation_history(ff, rl, dl, acc).rows
    got = stored_table(spark, f"{base}/table").select(*want.columns)
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_reconciliation_stream_stages_sums(spark):
    # made-up deliveries: a repeated line, a line without an account, a malformed amount of an account that is not listed
    # and one that leaves its date out, until a redelivery corrects it
    f = Feeds()
    f.deliver(1, "EAA", layout.REALIZED, "20240104", HDR, [("A01", "1", "1", "0"), ("A01", "1", "1", "0"), (None, "9", "1", "0"), ("A09", "x", "1", "0")])
    f.deliver(2, "EAA", layout.DAILY, "20240104", DHDR, [("A01", "2", None, "0"), ("A02", "3", "1", "0")])
    f.deliver(3, "EAA", layout.REALIZED, "20240105", HDR, [("A01", "(4.00)", "1", "0")])
    f.deliver(4, "EAA", layout.DAILY, "20240105", DHDR, [("A01", "4", "1", "0")])
    f.deliver(5, "EAA", layout.REALIZED, "20240105", HDR, [("A01", "-4", "1", "0")], dt.datetime(2024, 1, 6, 9))
    base = tempfile.mkdtemp(prefix="recon-stream-")
    rs, ds = rows_schema(layout.REALIZED), rows_schema(layout.DAILY)
    acc = accounts(spark, ["A01", "A02"])
    ff, rl, dl = f.frames(spark)
    # the first line of delivery 1 comes a batch before its others, and its catalog row comes twice
    batches = [({1, 2, 3, 4}, f.lines[layout.REALIZED][:1]), ({1}, f.lines[layout.REALIZED][1:5]), ({5}, f.lines[layout.REALIZED][5:])]
    for n, (ids, realized) in enumerate(batches):
        land(spark, f"{base}/catalog", [x for x in f.files if x[0] in ids], FEED_FILES)
        land(spark, f"{base}/realized", realized, rs)
        land(spark, f"{base}/daily", f.lines[layout.DAILY] if n == 0 else [], ds)
        reconciliation_stream(spark, f"{base}/catalog", f"{base}/realized", f"{base}/daily", acc, f"{base}/table", f"{base}/ckpt", FEED_FILES, rs, ds)
        if n == 1:
            assert {r.business_date.day for r in stored_table(spark, f"{base}/table").collect()} == {4}
    want = history.reconciliation_history(ff, rl, dl, acc).rows
    assert canon_rows(stored_table(spark, f"{base}/table").select(*want.columns).collect()) == canon_rows(want.collect())
    # one row per batch, delivery and account, not one per line
    staged = PartTable(spark, f"{base}/table__staging/realized")
    rows = spark.read.parquet(*staged.parts().values())
    assert "source_file" not in rows.columns
    assert sorted((r.delivery_id, r.Account or "", r.TodayRealizedPL) for r in rows.collect()) == [(1, "", 9), (1, "A01", 1), (1, "A01", 1), (1, "A09", 0), (3, "A01", 0), (5, "A01", -4)]


def test_backfill_restart_equals_one_run(spark, monkeypatch):
    f = feeds()
    ff, rl, dl = f.frames(spark)
    acc = accounts(spark, ["A01", "A02"])
    table = tempfile.mkdtemp(prefix="backfill-") + "/recon"
    assert backfill_reconciliation(ff, rl, dl, acc, table, dates_per_batch=1, max_batches=1) == 1
    # the first call has summed all lines; a later one, also after a stop, reads none
    gone = rl.withColumn("delivery_id", F.raise_error(F.lit("a line was read")).cast("long"))
    with monkeypatch.context() as m:
        m.setattr(PartTable, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            backfill_reconciliation(ff, gone, dl, acc, table, dates_per_batch=1)
    assert {r.business_date.day for r in backfilled(spark, table).collect()} == {4}
    assert backfill_reconciliation(ff, gone, dl, acc, table, dates_per_batch=1) == 1
    assert backfill_reconciliation(ff, rl, dl, acc, table, dates_per_batch=1) == 0
    want = history.reconciliation_history(ff, rl, dl, acc).rows
    got = backfilled(spark, table).select(*want.columns)
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_catalog_upsert_updates_in_place(spark):
    from ledgerline.plans.jobs import current_deliveries

    folder = tempfile.mkdtemp(prefix="catalog-")
    f = feeds()
    first = [x for x in f.files if x[0] in (1, 3)]
    spark.createDataFrame(first, FEED_FILES).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
    before = {r.path: (r.delivery_id, r.deliveries) for r in current_deliveries(spark, folder).collect()}
    # the redelivery (2) of the first path arrives; the job runs again
    spark.createDataFrame(f.files, FEED_FILES).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
    after = [(r.path, r.delivery_id, r.deliveries) for r in current_deliveries(spark, folder).collect()]
    p1 = "inbound/EAA/2024/EAA_RealizedPL_20240104.csv"
    assert before[p1] == (1, 1)
    assert sorted(after) == sorted([(p1, 2, 2), ("inbound/EAA/2024/EAA_RealizedPL_20240105.csv", 3, 1),
                                    ("inbound/EAA/2024/EAA_DailyPL_20240104.csv", 4, 1),
                                    ("inbound/EAA/2024/EAA_DailyPL_20240105.csv", 5, 1)])


def test_staging_keeps_few_parts(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.streaming.feeds.MERGE", 3)
    schema = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("n", T.LongType())])
    folder = tempfile.mkdtemp(prefix="staging-")
    staging = Staging(spark, folder, schema)
    rows = lambda epoch: spark.range(epoch, epoch + 2).select(F.col("id").alias("delivery_id"), F.lit(epoch).cast("long").alias("n"))
    for epoch in range(19):
        staging.add(rows(epoch), epoch)
        if epoch == 7:  # a batch is replayed after a stop, by a new process
            staging = Staging(spark, folder, schema)
            staging.add(rows(epoch), epoch)
    assert sorted(map(tuple, staging.rows().collect())) == sorted((epoch + k, epoch) for epoch in range(19) for k in (0, 1))
    assert len(staging.table.parts()) <= 3 * 3
    # what the merges replaced is gone, but for what the stopped process wrote
    assert len(os.listdir(folder)) <= 3 * 3 + 8
    known = spark.createDataFrame([(3,), (5,)], "delivery_id long")
    assert {r.delivery_id for r in staging.lines_of(known).collect()} == {3, 4, 5}


def test_a_stream_leaves_no_work_files(spark):
    f = feeds()
    base = tempfile.mkdtemp(prefix="stream-")
    rs = rows_schema(layout.REALIZED)
    land(spark, f"{base}/catalog", f.files, FEED_FILES)
    land(spark, f"{base}/lines", f.lines[layout.REALIZED], rs)
    spark.conf.set("spark.ledgerline.tables", f"{base}/work")
    try:
        realized_feed_stream(spark, f"{base}/catalog", f"{base}/lines", f"{base}/table", f"{base}/ckpt", FEED_FILES, rs)
    finally:
        spark.conf.unset("spark.ledgerline.tables")
    assert stored_table(spark, f"{base}/table").count() == 3
    assert not os.path.exists(f"{base}/work/ledgerline-work") or not os.listdir(f"{base}/work/ledgerline-work")


def test_a_batch_is_read_from_files(spark, monkeypatch):
    f = feeds()
    base = tempfile.mkdtemp(prefix="stream-")
    rs = rows_schema(layout.REALIZED)
    land(spark, f"{base}/catalog", f.files, FEED_FILES)
    land(spark, f"{base}/lines", f.lines[layout.REALIZED], rs)
    seen = []

    def touched(batch, catalog):
        seen.append((batch.storageLevel.useMemory, bool(batch.inputFiles())))
        return _touched_dates(batch, catalog)

    monkeypatch.setattr("ledgerline.streaming.feeds._touched_dates", touched)
    realized_feed_stream(spark, f"{base}/catalog", f"{base}/lines", f"{base}/table", f"{base}/ckpt", FEED_FILES, rs)
    # no task takes a whole cached block, which is as large as its text is when unpacked
    assert seen == [(False, True)]
    assert stored_table(spark, f"{base}/table").count() == 3


def test_served_requests_share_few_files(spark):
    f = feeds()
    ff, rl, dl = f.frames(spark)
    base = tempfile.mkdtemp(prefix="requests-")
    items = [(n, ("realized", "daily", "reconcile")[n % 3], "2024-01-05", ["EAA"], "core_pl", dt.datetime(2024, 1, 5, 10)) for n in range(30)]
    asked = runs(spark, items)

    def serve(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{base}/land")
        report_run_stream(spark, f"{base}/land", asked.schema, ff, rl, dl, accounts(spark, ["A01", "A02"]), f"{base}/store", f"{base}/ckpt")
        return {r.run_id: (r.status, r.rows) for r in served_runs(spark, f"{base}/store").collect()}

    ok = {n: ("ok", 2) for n in range(30)}
    assert serve(asked.where("run_id < 20")) == {n: ok[n] for n in range(20)}
    # request 3 comes again, for a date without files: its later outcome counts
    again = runs(spark, [(3, "realized", "2024-02-05", ["EAA"], "core_pl", dt.datetime(2024, 2, 5, 10))])
    assert serve(asked.where("run_id >= 20").union(again)) == ok | {3: ("failed", 0)}
    folders = [d for d, _, files in os.walk(f"{base}/store") if any(n.endswith(".parquet") for n in files)]
    assert len(folders) == 5 * 2  # one a table and batch, however many requests there are


def test_backfill_takes_few_batches(spark):
    # made-up deliveries of seven dates
    f = Feeds()
    for n in range(7):
        f.deliver(2 * n, "EAA", layout.REALIZED, f"202401{10 + n}", HDR, [("A01", str(n), "1", "0")])
        f.deliver(2 * n + 1, "EAA", layout.DAILY, f"202401{10 + n}", DHDR, [("A01", "5", "1", "0")])
    ff, rl, dl = f.frames(spark)
    table = tempfile.mkdtemp(prefix="backfill-") + "/recon"
    assert backfill_reconciliation(ff, rl, dl, accounts(spark, ["A01"]), table, dates_per_batch=1) == 3
    got = {r.business_date.day: r.RealizedPL_TodayRealizedPL for r in backfilled(spark, table).where("not is_total").collect()}
    assert got == {10 + n: n for n in range(7)}
