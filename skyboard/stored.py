"""Stored tables that stay readable while they change.

A table is a folder of data and a small log of versions. A change writes its
rows to a folder of their own and then adds one line to the log, which names
all folders that make up the table from then on. A job that fails before that
line leaves the old version in place, and readers see one version or the
other. One writer at a time; folders of old versions are left to the owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "version bigint, folders array<string>"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, kind: str = "parquet") -> DataFrame:
    """A dataset with its declared schema; no rows before it is first written."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StoredTable:
    """A table under ``root``, whose folders can be divided by ``partitions``.

    With a ``key`` it is kept in hash buckets instead, which can be replaced one by one.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, partitions: Sequence[str] = (),
        key: str | None = None, buckets: int = 32,
    ) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partitions, self.key, self.buckets = list(partitions), key, buckets

    def version(self, upto: int | None = None) -> Row | None:
        """The newest line of the log, or the newest that is not above ``upto``; None before the first."""
        log = read_or_empty(self.spark, f"{self.root}/versions", VERSIONS)
        log = log if upto is None else log.filter(F.col("version") <= upto)
        return log.orderBy(F.desc("version")).first()

    def rows(self, upto: int | None = None) -> DataFrame:
        """All rows of the newest version, or of the newest not above ``upto``."""
        found = self.version(upto)
        return self._read(found.folders if found else [])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.root}/data"
        rows = self.spark.read.schema(self.schema).option("basePath", data).parquet(*[f"{data}/{f}" for f in folders])
        return rows.select(self.schema.fieldNames())

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _write(self, rows: DataFrame, version: int) -> None:
        """Write to the version's own folder; what a failed attempt left there is replaced."""
        rows, partitions = rows.select(self.schema.fieldNames()), self.partitions
        if self.key:
            rows, partitions = rows.withColumn("bucket", self._bucket()), ["bucket"]
        if partitions:
            # Rebalancing splits what is too large for one task.
            rows = rows.hint("rebalance", *partitions)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(partitions) if partitions else writer).parquet(f"{self.root}/data/version={version}")

    def _commit(self, version: int, folders: list[str]) -> DataFrame:
        line = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("bigint").alias("version"), F.array(*map(F.lit, folders)).cast("array<string>").alias("folders")
        )
        line.write.mode("append").parquet(f"{self.root}/versions")
        return self._read(folders)

    def next_version(self) -> int:
        last = self.version()
        return last.version + 1 if last else 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table; returns the table."""
        version = self.next_version()
        self._write(rows, version)
        folder = f"version={version}"
        if not self.key:
            return self._commit(version, [folder])
        written = self.spark.read.schema("bucket int").parquet(f"{self.root}/data/{folder}")
        return self._commit(version, [f"{folder}/bucket={r.bucket}" for r in written.distinct().orderBy("bucket").collect()])

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` and leave all files as they are; returns the table. Not for tables with a key."""
        last, version = self.version(), self.next_version()
        self._write(rows, version)
        return self._commit(version, [*(last.folders if last else []), f"version={version}"])

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None
    ) -> DataFrame:
        """Rewrite the buckets that hold keys of ``changes`` and keep all others; returns the table.

        ``combine(stored, changed)`` gets the rows of these buckets and returns
        their new rows, at least one for each changed key. ``changes`` is read
        twice, so hand over rows that are stored or quickly computed.
        """
        last = self.version(None if version is None else version - 1)
        version = self.next_version() if version is None else version
        touched = {r.bucket for r in changes.select(self._bucket().alias("bucket")).distinct().collect()}
        old = last.folders if last else []
        hit = [f for f in old if int(f.rsplit("=", 1)[1]) in touched]
        if touched:
            self._write(combine(self._read(hit), changes), version)
        kept = [f for f in old if f not in hit]
        return self._commit(version, kept + [f"version={version}/bucket={b}" for b in sorted(touched)])


class ChangeLog:
    """The state of many keys, kept by a stream: a stored table and the changes since.

    A batch writes only the rows it changed. Reading merges them with the
    table through ``newest``, which keeps one row for each key, whatever the
    order or number of equal rows. After every ``compact_after`` batches the
    changes go into the table, whose other buckets stay as they are.
    """

    def __init__(
        self, table: StoredTable, newest: Callable[[DataFrame], DataFrame], compact_after: int = 50
    ) -> None:
        self.table, self.newest, self.compact_after = table, newest, compact_after

    def _changes(self, since: int, before: int | None = None) -> DataFrame:
        """Changes that the table's version ``since`` doesn't have yet."""
        names = self.table.schema.fieldNames()
        schema = T.StructType([*self.table.schema.fields, T.StructField("batch", T.LongType())])
        rows = read_or_empty(self.table.spark, f"{self.table.root}/changes/since={since}", schema)
        return (rows if before is None else rows.filter(F.col("batch") < before)).select(names)

    def state(self, before: int | None = None) -> DataFrame:
        """One row per key; with ``before``, as it was before that batch, also while it runs again."""
        base = self.table.version(before)
        changes = self._changes(base.version if base else -1, before)
        return self.newest(self.table.rows(before).unionByName(changes))

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Write what a batch changed; a batch that runs again replaces its own rows."""
        base = self.table.version(batch_id)
        since = base.version if base else -1
        if batch_id - max(since, 0) >= self.compact_after:
            # All batches before this one are complete and never run again.
            self.table.merge(
                self.newest(self._changes(since, batch_id)), lambda old, new: self.newest(old.unionByName(new)), batch_id
            )
            since = batch_id
        rows = changed.select(self.table.schema.fieldNames())
        rows.write.mode("overwrite").parquet(f"{self.table.root}/changes/since={since}/batch={batch_id}")
