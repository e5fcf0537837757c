"""Serving report requests as a stream.

Requests arrive as Parquet files of ``report_runs`` rows; the feed tables
are static.  Each micro-batch runs its requests with the report jobs (each
request sees only deliveries received at or before its ``requested_at``) and
stores, keyed by ``run_id``, the report rows and the outcome.  Every stored
table has one part a batch, in the order of ``run_id``, so the number of files
follows the batches and not the requests.  A batch replayed after a restart
replaces its own part instead of adding to it; the query checkpoint records
which files were served.  Store and checkpoint belong together: a new
checkpoint needs a new store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.runs import RunBook
from ledgerline.storage import PartTable, short_lived_work, work_folder

REPORTS = ("realized", "daily", "daily_mtd", "reconcile")
#: Number of the batch that served a request; the latest one counts if it came again.
BATCH = "batch"


def report_run_stream(
    spark: SparkSession,
    runs_folder: str,
    runs_schema: T.StructType,
    feed_files: DataFrame,
    realized_rows: DataFrame,
    daily_rows: DataFrame,
    account_list: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Serve every request file available now; results go under ``store``
    (``<store>/reports/<report>`` and ``<store>/outcomes``)."""

    def process(batch: DataFrame, epoch: int) -> None:
        with short_lived_work(spark):
            # adaptive execution is off in the session of a batch, so the work is done in that of the caller
            folder = work_folder(spark, "requests")
            batch.dropDuplicates(["run_id"]).write.parquet(folder)
            runs = spark.read.schema(runs_schema).parquet(folder)
            if runs.isEmpty():
                return
            book = RunBook(runs, feed_files, realized_rows, daily_rows, account_list)
            tables = {f"reports/{report}": book.report(report) for report in REPORTS}
            for name, rows in (tables | {"outcomes": book.outcomes()}).items():
                table = PartTable(spark, f"{store}/{name}")
                table.put(rows.withColumn(BATCH, F.lit(epoch).cast("bigint")), str(epoch), order_by=["run_id"])

    reader = spark.readStream.schema(runs_schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    q = (
        reader.parquet(runs_folder)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def served_runs(spark: SparkSession, store: str) -> DataFrame:
    """One row per served request: report, status, reason and the number of
    report rows stored for it."""
    keys = f"run_id bigint, {BATCH} bigint"
    outcomes = PartTable(spark, f"{store}/outcomes").read(T.StructType.fromDDL(f"{keys}, report string, status string, reason string"))
    latest = outcomes.groupBy("run_id").agg(F.max(F.struct(BATCH, "report", "status", "reason")).alias("o")).select("run_id", "o.*")
    rows = [PartTable(spark, f"{store}/reports/{report}").read(T.StructType.fromDDL(keys)) for report in REPORTS]
    counts = reduce(DataFrame.unionByName, rows).groupBy("run_id", BATCH).agg(F.count(F.lit(1)).alias("rows"))
    return latest.join(counts, ["run_id", BATCH], "left").select(
        "run_id", "report", "status", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
