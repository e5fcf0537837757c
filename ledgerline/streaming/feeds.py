"""Streaming jobs over feed deliveries.

Deliveries (catalog rows) and their data lines arrive as separate file
streams, in any order.  One micro-batch query reads the union of the streams
and, in ``foreachBatch``:

1. stages the batch's catalog rows and data lines as a part named by the
   batch id (a batch replayed after a restart replaces its own earlier attempt
   instead of adding to it); parts of earlier batches are merged as they add
   up, so a batch never lists more than a few;
2. finds the business dates the batch touches: dates of the paths of its
   deliveries, and of the deliveries of its lines that the staged catalog
   already knows (lines whose delivery is not known yet wait in staging and
   are picked up when it arrives);
3. recomputes those dates with the batch jobs of the library from the
   staged catalog and the staged lines of those dates' current deliveries
   (lines are staged in the order of their delivery, so a batch skips most
   others), and switches them into the stored table together.

The reconciliation needs no single lines, so it stages their sums per delivery and
account: a batch's lines are read once, in the few columns that are summed.

The stored table therefore always equals the batch job over the input seen
so far, and the query's checkpoint makes a stop and restart resume without
losing or double counting anything.  Table and checkpoint belong together: a
new checkpoint needs a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import layout
from ledgerline.functions.columns import amount, is_malformed, sum_amount
from ledgerline.plans import history, ledger, typed
from ledgerline.sources.feeds import deliveries
from ledgerline.storage import PartTable, materialize, short_lived_work

KIND = "__kind"

#: Measures that the summaries of a reconciliation need.
RECONCILED = {layout.REALIZED: layout.REALIZED_MEASURES, layout.DAILY: layout.DAILY_MEASURES}


#: Parts of one size that staging merges into one.
MERGE = 8


class Staging:
    """Rows that a stream has received so far, in few parts.

    A batch adds one part.  Eight parts of one size are merged into one of the
    next, so a row is written again only once for each power of eight batches,
    and the number of parts grows with the logarithm of that of batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.table = PartTable(spark, path)
        self.schema = schema

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Stage the rows of batch ``epoch``, in place of an earlier attempt at it."""
        level, full = 0, self._finished(0, epoch)
        while len(full) >= MERGE:
            merged = f"{level + 1}-{max(int(n.split('-')[1]) for n in full)}"
            self.table.put_sorted(self.table.read(self.schema, full), merged, "delivery_id", instead_of=full)
            level, full = level + 1, self._finished(level + 1, epoch)
        self.table.put_sorted(rows.select(*self.schema.names), f"0-{epoch}", "delivery_id")

    def _finished(self, level: int, epoch: int) -> list[str]:
        """Parts of one size whose batches all came before ``epoch`` and so won't be replayed."""
        return [n for n in self.table.parts() if n.startswith(f"{level}-") and int(n.split("-")[1]) < epoch]

    def rows(self) -> DataFrame:
        return self.table.read(self.schema)

    def lines_of(self, catalog: DataFrame) -> DataFrame:
        """The rows whose ``delivery_id`` lies in the range of those in ``catalog``."""
        low, high = catalog.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        return self.rows().where(F.col("delivery_id").between(low, high))


def _replace_dates(out: DataFrame, table: str, dates: list) -> None:
    """Put the rows of ``out`` in place of those of ``dates`` in ``table``, all at once."""
    PartTable(out.sparkSession, table).put_by(out, "business_date", [d.isoformat() for d in dates])


def _envelope(catalog: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    """Union of the catalog stream and the row streams, tagged by kind."""
    out = catalog.withColumn(KIND, F.lit("delivery"))
    for feed, r in rows.items():
        out = out.unionByName(r.withColumn(KIND, F.lit(feed)), allowMissingColumns=True)
    return out


def _touched_dates(batch: DataFrame, catalog_all: DataFrame) -> list:
    ids = batch.where(F.col("delivery_id").isNotNull()).select("delivery_id").distinct()
    cat = deliveries(catalog_all).select("delivery_id", "path", "business_date")
    paths = cat.join(ids, "delivery_id", "left_semi").select("path").distinct()
    days = cat.join(paths, "path", "left_semi").where(F.col("business_date").isNotNull())
    # one value per business date the batch touched
    return sorted(r[0] for r in days.select("business_date").distinct().collect())


def _by_dates(catalog_all: DataFrame, dates: list) -> DataFrame:
    """Catalog rows of paths whose business date is one of ``dates``."""
    d = deliveries(catalog_all)
    return d.where(F.col("business_date").isin(dates)).select(*catalog_all.columns)


def _summed(batch: DataFrame) -> DataFrame:
    """``batch`` with the lines of each delivery and account summed, of both feeds in one pass; catalog rows stay."""
    measures = list(dict.fromkeys([*RECONCILED[layout.REALIZED], *RECONCILED[layout.DAILY]]))
    return batch.groupBy(*[c for c in batch.columns if c not in measures]).agg(
        *[sum_amount(amount(m)).alias(m) for m in measures],
        *[F.count(F.when(is_malformed(m), 1)).alias(ledger.malformed_count(m)) for m in measures],
    )


def _sums_schema(feed: str) -> T.StructType:
    """Columns of the staged sums of ``feed``."""
    names = ["delivery_id", layout.FEED_KEY[feed], *RECONCILED[feed], *map(ledger.malformed_count, RECONCILED[feed])]
    return T.StructType([ledger.sums_schema(feed)[name] for name in names])


def _run(stream: DataFrame, staged: dict[str, Staging], update, checkpoint: str, prepare=lambda batch: batch) -> None:
    """Stage each batch by kind, as ``prepare`` makes it, then let ``update`` bring the stored table up to date.

    A batch is read several times, so it lies in work files: each pass reads only the kind
    and columns it needs, in splits of a bounded size, and no executor holds the batch."""

    def process(batch: DataFrame, epoch: int) -> None:
        with short_lived_work(batch.sparkSession):
            batch = materialize(prepare(batch), "batch")
            for kind, staging in staged.items():
                staging.add(batch.where(F.col(KIND) == kind), epoch)
            update(batch)

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def _read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def realized_feed_stream(
    spark: SparkSession,
    catalog_folder: str,
    rows_folder: str,
    table: str,
    checkpoint: str,
    catalog_schema: T.StructType,
    rows_schema: T.StructType,
    max_files_per_batch: int | None = None,
) -> None:
    """Ingest RealizedPL deliveries and lines arriving as Parquet files in
    two folders into the stored table ``table`` (``storage.stored_table`` reads it; one part a
    business date), processing all files available now.  Lines with malformed amounts
    go as they are to ``<table>__quarantine``, by business date too.
    ``checkpoint`` holds the query's progress; staging lives next to the table."""
    catalog = Staging(spark, f"{table}__staging/catalog", catalog_schema)
    lines = Staging(spark, f"{table}__staging/rows", rows_schema)

    def update(batch: DataFrame) -> None:
        dates = _touched_dates(batch, catalog.rows())
        if dates:
            scope = _by_dates(catalog.rows(), dates)
            # the lines are read and typed once for both tables
            rows = typed.typed_feed(scope, lines.lines_of(scope), layout.REALIZED, all_rows=True)
            malformed = PartTable(batch.sparkSession, table).put_apart_by(rows, "malformed", "business_date", [d.isoformat() for d in dates])
            _replace_dates(typed.quarantined_rows(malformed), f"{table}__quarantine", dates)

    stream = _envelope(
        _read_stream(spark, catalog_folder, catalog_schema, max_files_per_batch),
        {layout.REALIZED: _read_stream(spark, rows_folder, rows_schema, max_files_per_batch)},
    )
    _run(stream, {"delivery": catalog, layout.REALIZED: lines}, update, checkpoint)


def reconciliation_stream(
    spark: SparkSession,
    catalog_folder: str,
    realized_folder: str,
    daily_folder: str,
    account_list: DataFrame,
    table: str,
    checkpoint: str,
    catalog_schema: T.StructType,
    realized_schema: T.StructType,
    daily_schema: T.StructType,
    max_files_per_batch: int | None = None,
) -> None:
    """Keep the stored table ``table`` (``storage.stored_table`` reads it; one part a
    business date) up to date as deliveries and lines of both feeds arrive; each
    touched date is recomputed from all input staged so far, so a late or
    corrected file revises its date and a superseded delivery's effect
    disappears.  The sums of all accounts are staged, so a change of the list
    counts for every date that is computed after it."""
    catalog = Staging(spark, f"{table}__staging/catalog", catalog_schema)
    realized = Staging(spark, f"{table}__staging/realized", _sums_schema(layout.REALIZED))
    daily = Staging(spark, f"{table}__staging/daily", _sums_schema(layout.DAILY))

    def update(batch: DataFrame) -> None:
        dates = _touched_dates(batch, catalog.rows())
        if dates:
            scope = _by_dates(catalog.rows(), dates)
            s = history.reconciliation_history(scope, realized.lines_of(scope), daily.lines_of(scope), account_list, summed=True)
            _replace_dates(s.rows, table, dates)

    lines = {
        layout.REALIZED: _read_stream(spark, realized_folder, realized_schema, max_files_per_batch),
        layout.DAILY: _read_stream(spark, daily_folder, daily_schema, max_files_per_batch),
    }
    stream = _envelope(
        _read_stream(spark, catalog_folder, catalog_schema, max_files_per_batch),
        {feed: r.select("delivery_id", layout.FEED_KEY[feed], *RECONCILED[feed]) for feed, r in lines.items()},
    )
    _run(stream, {"delivery": catalog, layout.REALIZED: realized, layout.DAILY: daily}, update, checkpoint, _summed)
