"""Find documents whose texts are equal but for white space.

Every task sends the sorted hashes of its texts to the tasks that own their
range, Golomb-coded to a few bytes each, and gets back one bit per hash:
does another task hold it too? Only the texts of suspects are then shuffled
and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm import golomb
from skyboard.llm.common import only_possible, read, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _normalised(text_col: str):
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def _messages(keys: DataFrame, owner_bits: int) -> DataFrame:
    """One row per task and owner: coded hashes, and the ids and number of the rows behind each of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if not parts:
            return
        ids, hashes = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        values, starts, counts = np.unique(hashes[order], return_index=True, return_counts=True)
        ids = ids[order]
        owners = (values >> np.uint64(64 - owner_bits)).astype(np.int64)
        borders = np.flatnonzero(np.r_[True, np.diff(owners) > 0, True])
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            end = starts[b] if b < len(starts) else len(ids)
            yield pa.RecordBatch.from_pydict({
                "sender": [TaskContext.get().partitionId()], "owner": [int(owners[a])],
                "coded": [golomb.encode(values[a:b])], "ids": [ids[starts[a] : end].tobytes()],
                "counts": [counts[a:b].astype("<i8").tobytes()],
            })

    return keys.select("id", "hash").mapInArrow(run, "sender bigint, owner bigint, coded binary, ids binary, counts binary")


def _answers(messages: DataFrame) -> DataFrame:
    """For each message one bit per hash: 1 if another task sent the same hash."""

    def answer(table: pa.Table) -> pa.Table:
        lists = [golomb.decode(c) for c in table["coded"].to_pylist()]
        _, back, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = np.split(counts[back] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({
            "sender": table["sender"], "owner": table["owner"],
            "bits": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()),
        })

    return (
        messages.select("sender", "owner", "coded").groupBy("owner")
        .applyInArrow(answer, "sender bigint, owner bigint, bits binary")
    )


def _suspects(messages: DataFrame, answers: DataFrame) -> DataFrame:
    """Ids of rows whose hash occurs more than once, in their own task or elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, counts, bits in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                times = np.frombuffer(counts, "<i8")
                shared = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(times)).astype(bool)
                found = np.frombuffer(ids, "<i8")[np.repeat(shared | (times > 1), times)]
                yield pa.RecordBatch.from_pydict({"id": found})

    joined = messages.select("sender", "owner", "ids", "counts").join(answers, ["sender", "owner"])
    return joined.select("ids", "counts", "bits").mapInArrow(run, "id bigint")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts.

    Texts are equal when they match after each run of ASCII white space
    becomes one space; null counts as empty, and empty texts are equal.
    Returns for each row: its id (an integer, not null), ``keep_id`` (the
    group's smallest id), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text. Rows that repeat an id and its text count in the
    group's size and are all returned. Other columns are ignored; an empty
    table gives an empty one.
    """
    spark = docs.sparkSession
    text = _normalised(text_col)
    digest = F.unhex(F.sha2(text, 256))
    keys = staged(
        docs.select(F.col(id_col).cast("bigint").alias("id"), digest.alias("digest"))
        .withColumn("hash", F.xxhash64("digest")), "exact-keys"
    )
    owner_bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    messages = staged(_messages(keys, owner_bits), "exact-messages")
    suspects = staged(_suspects(messages, _answers(messages)), "exact-suspects").distinct()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("t"))
    texts = only_possible(rows, "id", suspects).join(suspects, "id", "left_semi")
    groups = (
        texts.groupBy(_normalised("t").alias("t")).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.unhex(F.sha2("t", 256)).alias("digest"), "keep_id", "group_size")
    )
    return keys.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the copy that stays of each."""
    return exact_groups(read(spark, tables_dir, "documents"))
