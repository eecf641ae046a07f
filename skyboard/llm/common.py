"""Helpers shared by the corpus operators: table access, staged tables and Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.config import new_work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps start from files every executor can read,
    so a lost executor costs its running tasks only.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1_000_000
) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of consecutive rows, about ``max_bytes`` of text at a time; a null text is empty.

    The first column holds the ids, the second the texts. A text longer than
    the limit makes a chunk of its own.
    """
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield ids[start:row].to_pylist(), _texts(column[start:row])
                start, size = row, 0
            size += length
        if start < len(lengths):
            yield ids[start:].to_pylist(), _texts(column[start:])
    return_memory()


def return_memory() -> None:
    """Give the system back what a task no longer uses: Python workers live on between tasks, next to the executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # part of the GNU C library
        trim(0)


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def map_texts(
    docs: DataFrame, columns: Sequence[str], function: Callable[[list, list[str]], dict[str, list]], schema: str,
    max_bytes: int = 1_000_000,
) -> DataFrame:
    """Apply ``function(ids, texts)`` to chunks of the two ``columns``; it returns columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, max_bytes):
            yield pa.RecordBatch.from_pydict(function(ids, texts), schema=target)

    return docs.select(*columns).mapInArrow(run, schema)


class WordCache(dict):
    """What is known of each word so far in this Python worker, emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 400_000) -> None:
        super().__init__()
        self.limit = limit

    def learn(self, lists: Sequence[Sequence[str]], compute: Callable[[list[str]], Iterable]) -> None:
        """Make sure that every word of ``lists`` is known; ``compute`` gets the new ones."""
        words = set().union(*lists)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(words)
        self.update(zip(new, compute(new), strict=True))


#: Bits of the filter in ``may_be_in``: 2 MB, whatever the data size.
FILTER_BITS = 1 << 24


def may_be_in(spark: SparkSession, key: str, wanted: DataFrame) -> Column:
    """A test on column ``key``: true for all keys of ``wanted`` and for few others.

    Lets a following join shuffle few texts. The filter is one bit per hash
    value, gathered by Spark and broadcast; its size is fixed, so with very
    many keys it lets more rows pass but never loses one.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    words = (
        wanted.select(bit.alias("b")).groupBy(F.floor(F.col("b") / 32).alias("w"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(b % 32))")).alias("bits"))
    ).toPandas()
    table = np.zeros(FILTER_BITS // 32, "<u4")
    table[words["w"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(table)

    def test(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 5] >> (at & 31).astype("u4")) & 1 == 1)

    return F.pandas_udf(test, "boolean")(bit)


def only_possible(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` that may have a ``key`` of ``wanted``: all that do, few others."""
    return df.filter(may_be_in(df.sparkSession, key, wanted))


def without(df: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``unwanted``. Most rows pass without a shuffle."""
    suspect = may_be_in(df.sparkSession, key, unwanted)
    return df.filter(~suspect).union(df.filter(suspect).join(unwanted, key, "left_anti").select(df.columns))
