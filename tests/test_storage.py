"""Stored tables replace their earlier content, and size checks follow the data."""

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerline.operators.sizing import checked_broadcast
from ledgerline.storage import PartTable, store_table, stored_table, tables_root, work_folder


def test_a_later_result_replaces_the_earlier_one(spark):
    path = work_folder(spark, "stored")
    rows = [(dt.date(2024, 1, d), d) for d in (1, 2, 3)]
    stored = store_table(spark.createDataFrame(rows, "day date, n int"), path, ["day"])
    assert sorted(map(tuple, stored.collect())) == rows
    stored = store_table(spark.createDataFrame(rows[1:2], "day date, n int"), path, ["day"])
    assert list(map(tuple, stored.collect())) == rows[1:2]
    assert store_table(spark.createDataFrame([], "day date, n int"), path, ["day"]).collect() == []


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_stop_before_the_switch_leaves_the_old_table(spark, monkeypatch, mode):
    path = work_folder(spark, "switched")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        old = [(dt.date(2024, 1, d), d) for d in (1, 2, 3)]
        store_table(spark.createDataFrame(old, "day date, n int"), path, ["day"])
        with monkeypatch.context() as m:
            m.setattr(PartTable, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                store_table(spark.createDataFrame([(old[0][0], 9)], "day date, n int"), path, ["day"])
        assert sorted((r.day, r.n) for r in stored_table(spark, path).collect()) == old
        store_table(spark.createDataFrame([(old[0][0], 9)], "day date, n int"), path, ["day"])
        assert [(r.day, r.n) for r in stored_table(spark, path).collect()] == [(old[0][0], 9)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_parts_change_together_and_are_read_alone(spark):
    table = PartTable(spark, work_folder(spark, "parts"))
    rows = spark.createDataFrame([(dt.date(2024, 1, d), d) for d in (1, 1, 2)], "day date, n int")
    table.put_by(rows, "day", ["2024-01-01", "2024-01-02", "2024-01-03"])
    assert table.parts()["2024-01-03"] is None and table.read(rows.schema).count() == 3
    table.put_by(rows.filter("n = 2"), "day", ["2024-01-01", "2024-01-02"])
    assert [tuple(r) for r in table.read(rows.schema).collect()] == [(dt.date(2024, 1, 2), 2)]
    assert table.read(rows.schema, ["2024-01-01"]).count() == 0
    assert len(table.read(rows.schema, ["2024-01-02"]).inputFiles()) == 1
    with pytest.raises(RuntimeError):
        table.switch({}, after=1)


def test_a_grown_table_is_no_longer_broadcast(spark):
    path = work_folder(spark, "grown")
    hinted = lambda: "ResolvedHint" in checked_broadcast(spark.read.parquet(path), 20_000)._jdf.queryExecution().analyzed().toString()
    spark.range(5).write.parquet(path)
    assert hinted()
    spark.range(20_000).select(F.uuid()).withColumnRenamed("uuid()", "id").write.mode("overwrite").parquet(path)
    assert not hinted()


def test_stored_tables_lie_where_the_setting_says(spark):
    before = tables_root(spark)
    spark.conf.set("spark.ledgerline.tables", "s3a://desk/tables/")
    try:
        assert tables_root(spark) == "s3a://desk/tables"
    finally:
        spark.conf.unset("spark.ledgerline.tables")
    assert tables_root(spark) == before


def test_a_task_lists_many_folders(spark):
    table = PartTable(spark, tempfile.mkdtemp(prefix="parts-"))
    table.put_by(spark.range(100), "id", [str(n) for n in range(100)])
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        rows = table.read(spark.range(1).schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 32
    assert rows.count() == 100


def test_reports_of_many_runs_share_files(spark):
    from ledgerline.plans.jobs import _store_runs

    source = tempfile.mkdtemp(prefix="runs-")
    kept = _store_runs(spark.range(50).selectExpr("id as run_id", "id * 2 as n"), spark, source, "report", ["run_id", "n"])
    assert sorted(map(tuple, kept.collect())) == [(n, 2 * n) for n in range(50)]
    assert len(kept.inputFiles()) < 10
