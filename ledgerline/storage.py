"""Where jobs keep the tables they write.

Stored tables outlive the session: they lie in the folder that the setting
``spark.ledgerline.tables`` names, else in the warehouse folder, with a
sub-folder per input folder.  Work files that one run reads again lie in the
folder that ``spark.checkpoint.dir`` names, else beside the stored tables, and
go when the application ends.  Both must be folders that all executors share.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Tasks that list the folders of a stored table, at most.
LISTING_TASKS = 32

#: Column of a row that is kept apart from a table: the row before it was changed for the table.
AS_IT_WAS = "as_it_was"

_work_folders: list[str] = []
_block = threading.local()


def tables_root(spark: SparkSession) -> str:
    """The folder of stored tables."""
    return (spark.conf.get("spark.ledgerline.tables", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path for files that only this run reads; what is there is removed when the application ends."""
    root = spark.conf.get("spark.checkpoint.dir", None) or tables_root(spark)
    path = f"{root.rstrip('/')}/ledgerline-work/{name}-{uuid.uuid4().hex[:12]}"
    if getattr(_block, "folders", None) is not None:
        _block.folders.append(path)
        return path
    if not _work_folders:
        atexit.register(_remove_work_folders)
    _work_folders.append(path)
    return path


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work files that this thread makes in the block when it ends.

    For jobs that go on for long, such as each batch of a stream."""
    outer, _block.folders = getattr(_block, "folders", None), []
    try:
        yield
    finally:
        for path in _block.folders:
            remove_folder(spark, path)
        _block.folders = outer


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _remove_work_folders() -> None:
    context = SparkContext._active_spark_context
    if context is not None and context._jsc is not None:
        spark = SparkSession(context)
        while _work_folders:
            remove_folder(spark, _work_folders.pop())


# Layout version of the stored tables; a change of a stored table's layout
# bumps it, so tables written by an older layout are never read back.
STORE_VERSION = "v5"


def table_location(spark: SparkSession, source: str, name: str) -> str:
    """Folder of the stored table ``name`` derived from input folder ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/ledgerline/{STORE_VERSION}/{tag}/{name}"


def materialize(df: DataFrame, name: str = "part") -> DataFrame:
    """Compute ``df`` once into Parquet work files and return a frame that reads them.

    Used for intermediate results that several outputs of one job reuse.  The
    lineage is cut: a lost executor costs a re-read of the files rather than a
    recomputation.  Unlike ``DataFrame.checkpoint``, the input is computed a
    single time.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _read_folders(spark: SparkSession, folders: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The Parquet files in ``folders``.

    Spark lists many folders by a job with a task for each; here a task lists many."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), LISTING_TASKS)))
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)
    finally:
        spark.conf.set(name, before)


class PartTable:
    """A stored table made of named parts, changed as a whole.

    Each part is a folder that is written once and never changed.  Numbered list
    files say which folders make up the table; the highest number counts.  A change
    writes new folders first and then one small list file, so readers see the table
    before or after it, also if the writer stops in between.  Folders that no list
    names any more stay for readers that still use them; the store's retention
    policy clears them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._lists = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_lists")
        self._files = self._lists.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[str | None] = set()

    def newest(self) -> int:
        """Number of the list that counts; 0 if there is none."""
        if not self._files.exists(self._lists):
            return 0
        names = [f.getPath().getName() for f in self._files.listStatus(self._lists)]
        return max((int(n[:-5]) for n in names if n[0].isdigit()), default=0)

    def parts(self) -> dict[str, str | None]:
        """Folder of each part; None for a part without rows."""
        newest = self.newest()
        if not newest:
            return {}
        stream = self._files.open(self.spark._jvm.org.apache.hadoop.fs.Path(self._lists, f"{newest:012d}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def switch(self, parts: dict[str, str | None], after: int) -> None:
        """Make ``parts`` the table, unless another run changed it since list number ``after``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        new, draft = path(self._lists, f"{after + 1:012d}.json"), path(self._lists, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(bytearray(json.dumps(parts, sort_keys=True), "utf-8"))
        finally:
            stream.close()
        if self._files.exists(new) or not self._files.rename(draft, new):
            raise RuntimeError(f"{self.path} was changed by another run")

    def put(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), alone: bool = False, order_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the part ``name``, in place of an earlier one; ``alone``, in place of all parts.

        ``partition_by`` makes a folder for each value, ``order_by`` files in the order of the values: for columns with many."""
        newest, folder = self.newest(), f"{self.path}/{uuid.uuid4().hex}"
        parts = {} if alone else self.parts()
        dealt = df.hint("rebalance", *partition_by, *order_by)
        if order_by:
            dealt = dealt.sortWithinPartitions(*partition_by, *order_by)
        dealt.write.partitionBy(*partition_by).parquet(folder)
        self.switch(parts | {name: folder}, newest)

    def put_sorted(self, df: DataFrame, name: str, column: str, instead_of: Sequence[str] = ()) -> None:
        """Write ``df`` as the part ``name``, in place of the parts ``instead_of`` too.

        Rows lie in the order of ``column``, so that a filter on it skips most of a file.  Of the
        parts and the list that go, those that this object wrote are removed: for tables without other readers."""
        newest, folder, parts = self.newest(), f"{self.path}/{uuid.uuid4().hex}", self.parts()
        df.hint("rebalance", column).sortWithinPartitions(column).write.parquet(folder)
        gone = {parts.pop(n, None) for n in (*instead_of, name)}
        self.switch(parts | {name: folder}, newest)
        superseded = f"{self.path}/_lists/{newest:012d}.json"
        gone = (gone | {superseded}) & self._written
        for old in gone:
            remove_folder(self.spark, old)
        self._written = self._written - gone | {folder, f"{self.path}/_lists/{newest + 1:012d}.json"}

    def put_by(self, df: DataFrame, column: str, names: Sequence[str]) -> None:
        """Write a part for each of ``names``: the rows whose ``column`` has that text; all change together."""
        newest, folder, parts = self.newest(), f"{self.path}/{uuid.uuid4().hex}", self.parts()
        df.withColumn("part", F.col(column).cast("string")).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        made = {f.getPath().getName() for f in self._files.listStatus(self.spark._jvm.org.apache.hadoop.fs.Path(folder))}
        self.switch(parts | {n: f"{folder}/part={n}" if f"part={n}" in made else None for n in names}, newest)

    def put_apart_by(self, df: DataFrame, flag: str, column: str, names: Sequence[str]) -> DataFrame:
        """Do as ``put_by`` with the rows whose ``flag`` is false; return those where it is true.

        One pass over ``df`` writes both; the second kind lies beside the table and is not part of it."""
        newest, folder, parts = self.newest(), f"{self.path}/{uuid.uuid4().hex}", self.parts()
        df.withColumn("part", F.col(column).cast("string")).hint("rebalance", flag, "part").write.partitionBy(flag, "part").parquet(folder)
        top = self._files.listStatus(self.spark._jvm.org.apache.hadoop.fs.Path(folder))
        kinds = {f.getPath().getName(): f.getPath() for f in top}
        own = kinds.get(f"{flag}=false")
        made = {f.getPath().getName() for f in self._files.listStatus(own)} if own else set()
        self.switch(parts | {n: f"{folder}/{flag}=false/part={n}" if f"part={n}" in made else None for n in names}, newest)
        schema = df.drop(flag).schema
        if f"{flag}=true" not in kinds:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/{flag}=true").select(*schema.names)

    def read(self, schema: StructType, names: Sequence[str] | None = None) -> DataFrame:
        """The rows of the table, or of the parts ``names`` alone; other parts are not listed or read."""
        folders = [f for n, f in self.parts().items() if f and (names is None or n in names)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return _read_folders(self.spark, folders, schema).select(*schema.names)


def store_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()) -> DataFrame:
    """Store a job's whole result in place of its earlier one and return what
    was stored, in the columns and types of ``df``.

    A date, request or workbook that the result no longer has is gone from the
    table; a result without rows is an empty table.  A stop leaves the earlier
    result as it was."""
    table = PartTable(df.sparkSession, path)
    table.put(df, "all", partition_by, alone=True, order_by=order_by)
    return table.read(df.schema)


def store_apart(df: DataFrame, flag: str, path: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Store the rows whose ``flag`` is false as ``store_table`` does; return them and the rows where it is true.

    One pass over ``df`` writes both; the second kind lies beside the table and is not part of it."""
    table = PartTable(df.sparkSession, path)
    newest, folder = table.newest(), f"{table.path}/{uuid.uuid4().hex}"
    df.hint("rebalance", flag, *partition_by).write.partitionBy(flag, *partition_by).parquet(folder)
    made = {f.getPath().getName() for f in table._files.listStatus(df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder))}
    table.switch({"all": f"{folder}/{flag}=false" if f"{flag}=false" in made else None}, newest)
    schema = df.drop(flag).schema
    if f"{flag}=true" not in made:
        return table.read(schema), df.sparkSession.createDataFrame([], schema)
    return table.read(schema), df.sparkSession.read.schema(schema).parquet(f"{folder}/{flag}=true").select(*schema.names)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """What ``store_table`` last stored at ``path``, without what only rows apart from the table hold."""
    return _read_folders(spark, [f for f in PartTable(spark, path).parts().values() if f]).drop(AS_IT_WAS)
