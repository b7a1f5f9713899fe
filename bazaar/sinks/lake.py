"""The lake: Parquet tables under one root folder.

* Full tables (raw customers, products and rates, clean customers and
  products, dimensions, the check report) are replaced as a whole.
* Order tables (raw order lines, clean order items, the fact) are partitioned
  by `order_date`; a load rewrites only the days it touches, with dynamic
  partition overwrite, so reloading a day never reads or rewrites another.
* Every write is complete under `_staged/` before the first old row goes. A
  frame may therefore read the table it replaces, and `recover` finishes a
  write that was stopped while its rows were put in place.
* `_journal/` records the finished steps of each day, and finished days.

Partitioned writes use Spark's REBALANCE hint on the partition column:
adaptive execution keeps a small day's rows together in one file and splits
a large day over several tasks, so no single task ever holds a whole large day.
Frames whose days already lie together are written as they are (`clustered`), and so are
staged days that are put in place.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "order_date"
RAW_ORDERS = "raw_orders"
SILVER_ORDERS = "silver_orders"
FACT = "fct_order_items"
ORDER_TABLES = (RAW_ORDERS, SILVER_ORDERS, FACT)
#: Rows lie by folder if writing them as they are gives no more files a folder than this.
FILES_A_FOLDER = 8
#: A task keeps so many files open instead of sorting its rows by folder.
OPEN_FILES = 32
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Of the codecs that Spark brings along, this one halves the hex keys of order tables.
CODEC = "zstd"


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._recovered = False

    # -- file system ----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _touch(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.create(p, True).close()

    @contextmanager
    def _unsorted(self):
        """Let tasks write to several folders at once during one write, restoring the session's
        setting afterwards. Sorting stored rows by folder would spill where files compress well."""
        conf = self.spark.conf
        before = conf.get(WRITERS)
        conf.set(WRITERS, str(OPEN_FILES))
        try:
            yield
        finally:
            conf.set(WRITERS, before)

    # -- tables ---------------------------------------------------------------
    def replace_as_stored(self, name: str, stored: DataFrame, by: str = DAY) -> None:
        """`replace` for rows read from files. Where these lie by folder already, as order lines do that were
        landed day by day, the rows are not shuffled."""
        files = stored.select(F.spark_partition_id().alias("_task"), by).distinct().groupBy(by).agg(F.count(F.lit(1)).alias("_files"))
        if files.agg(F.avg("_files") > FILES_A_FOLDER).first()[0]:
            self.replace(name, stored, by)
        else:
            with self._unsorted():
                self.replace(name, stored, by, clustered=True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None, required: str | None = None,
                clustered: bool = False) -> None:
        """Put a new table in place of the old one, once it is written in full. `clustered`: the
        rows of a folder already lie in few partitions of `df`, so they are not shuffled again.

        A failing write, or a frame without rows where `required` says what is then
        missing, leaves the old table as it was."""
        staged = self._stage("table", name, df, partition_by, clustered)
        if partition_by and not self._days(staged, partition_by):
            # one file without rows, so that the empty table has a schema
            self.spark.createDataFrame([], df.drop(partition_by).schema).coalesce(1).write.parquet(
                f"{staged}/{partition_by}=__HIVE_DEFAULT_PARTITION__")
        if required and self.spark.read.parquet(staged).isEmpty():
            raise FileNotFoundError(required)
        self._finish(staged)

    def replace_days(self, name: str, df: DataFrame, by: str = DAY) -> None:
        """Overwrite exactly the days (values of `by`) present in `df`; other days are untouched."""
        if self.exists(name):
            self._finish(self._stage("days", name, df, by))
        else:
            self.replace(name, df, by)

    def _stage(self, kind: str, name: str, df: DataFrame, by: str | None, clustered: bool = False) -> str:
        """Write `df` beside the tables, as a whole new table or as new days of one."""
        self.recover()
        staged = f"{self.root}/_staged/{kind}-{uuid.uuid4().hex[:12]}/{name}"
        if by and clustered:
            df.write.partitionBy(by).parquet(staged, compression=CODEC)
        elif by:
            df.hint("rebalance", by).write.partitionBy(by).parquet(staged, compression=CODEC)
        else:
            df.write.parquet(staged)
        return staged

    def _days(self, path: str, by: str) -> list[str]:
        return [c for c in self._children(path) if c.startswith(f"{by}=")]

    def _put(self, staged: str) -> None:
        """Put a complete staged write in its place; doing so again changes nothing."""
        folder, name = staged.rsplit("/", 1)
        target, days = self.path(name), [c for c in self._children(staged) if "=" in c]
        whole = folder.rsplit("/", 1)[1].startswith("table-")
        fs, new = self._fs_path(staged)
        if whole and not self._exists(target):
            fs.rename(new, self._fs_path(target)[1])
        elif whole or days:
            rows = self.spark.read.parquet(staged)
            if days:
                by = days[0].split("=")[0]
                rows = rows.withColumn(by, F.col(by).cast("date"))
            write = rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
            with self._unsorted():
                (write.partitionBy(by) if days else write).parquet(target, compression=CODEC)
        self.spark.catalog.refreshByPath(target)

    def _finish(self, staged: str) -> None:
        self._put(staged)
        fs, folder = self._fs_path(staged.rsplit("/", 1)[0])
        fs.delete(folder, True)

    def recover(self) -> None:
        """Finish writes that an earlier run completed under `_staged/` but did not put in place, or
        only in part. Call it before the first write to a lake that others left, never beside
        a running load. What the earlier run staged stays there, marked as done."""
        for label in self._children(f"{self.root}/_staged"):
            folder = f"{self.root}/_staged/{label}"
            for name in self._children(folder):
                if self._exists(f"{folder}/{name}/_SUCCESS") and not self._exists(f"{folder}/_done"):
                    self._put(f"{folder}/{name}")
                    self._touch(f"{folder}/_done")

    def stored_days(self, name: str) -> list[str]:
        """The order days for which a table has a folder."""
        days = (c.split("=")[1] for c in self._days(self.path(name), DAY))
        return [d for d in days if d[:1].isdigit()]

    def read_days(self, name: str, days, undated: bool = False) -> DataFrame | None:
        """The rows of the given order days, and those without a day if `undated`."""
        if not self.exists(name):
            return None
        wanted = F.col(DAY).isin([F.lit(d).cast("date") for d in days if d is not None])
        return self.read(name).where(wanted | F.col(DAY).isNull() if undated else wanted)

    def upsert_days(self, name: str, batch: DataFrame, key: str, days) -> None:
        """Keyed delete-and-insert scoped to `days`: rows of those days whose key is
        in the batch are replaced by the batch; the days' other rows survive."""
        old = self.read_days(name, days, undated=None in days)
        if old is not None:
            kept = old.select(*batch.columns).join(batch.select(key), key, "left_anti")
            batch = kept.unionByName(batch)
        self.replace_days(name, batch)

    def insert_new_keys(self, name: str, batch: DataFrame, key: str, days) -> None:
        """Append the batch rows whose key the stored table does not hold yet (only the
        key column of the touched days is read).

        For tables whose key determines the whole row this is an upsert that
        never rewrites existing files, and replaying a batch appends nothing."""
        self.recover()
        known = self.read_days(name, days, undated=None in days).select(key)
        new = batch.join(known, key, "left_anti")
        new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.path(name), compression=CODEC)

    @contextmanager
    def passing(self, df: DataFrame):
        """The rows of `df`, kept as compressed files while the block runs and removed after it."""
        path = f"{self.root}/_passing/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, compression=CODEC)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            fs, folder = self._fs_path(path)
            fs.delete(folder, True)

    # -- dated versions ---------------------------------------------------------
    def versions(self, name: str) -> list[str]:
        return [c.split("=", 1)[1] for c in self._children(self.path(name))
                if c.startswith("as_of=") and self._exists(f"{self.path(name)}/{c}/_SUCCESS")]

    def write_version(self, name: str, as_of, df: DataFrame) -> None:
        """Keep `df` beside the other versions of a table, in the folder of its day or number."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/as_of={as_of}")

    # -- journal ----------------------------------------------------------------
    def noted(self, day, step: str = "done") -> bool:
        """Whether a step of a day is recorded as finished."""
        return self._exists(f"{self.root}/_journal/{day}.{step}")

    def last_noted(self, step: str) -> str:
        """The latest day for which a step is recorded, else an empty text."""
        return max((c.split(".")[0] for c in self._children(f"{self.root}/_journal") if c.endswith(f".{step}")), default="")

    def note(self, day, step: str = "done") -> None:
        self._touch(f"{self.root}/_journal/{day}.{step}")
