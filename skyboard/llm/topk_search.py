"""Exact top-k search by inner product, in three phases with one safe cutoff per query.

A score is the sum of the scores of a few slices of the vectors. First each
task lists its best rows of every slice; their full scores give a cutoff that
the k-th best result reaches. Whatever scores that much must reach its
slice's share of the cutoff in at least one slice, so the second pass
collects only such entries, and the third step resolves their full scores
and ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyboard.llm.common import read, staged

#: Queries searched in one pass; with their vectors they are broadcast.
QUERY_BLOCK = 2048
#: Rows scored at once against a block of queries.
ROWS = 1024
SLICES = 2
LOWEST = np.iinfo(np.int64).min


def matrix(vectors: pa.Array | pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` components; shorter ones end in zeros."""
    out = np.zeros((len(vectors), dims))
    if isinstance(vectors, pa.Array) and len(flat := vectors.flatten()) == out.size and (vectors.value_lengths().to_numpy() == dims).all():
        return flat.to_numpy(zero_copy_only=False).reshape(out.shape)
    for row, v in zip(out, vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors, strict=True):
        row[: len(v)] = v[:dims]
    return out


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each query, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) > 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k] if len(order) else order


def _pass(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int, cutoffs: np.ndarray | None) -> DataFrame:
    """(query, id, score) of a task's entries: its slices' best without ``cutoffs``, else what may reach them."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((ids, vectors, cutoffs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, least = shared.value
        dims = queries.shape[1]
        cuts = np.linspace(0, dims, SLICES + 1).astype(int)
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                own, x = part.column(0).to_numpy(), matrix(part.column(1), dims)
                exact = float if np.abs(x).max(initial=0) * np.abs(queries).max(initial=0) * max(dims, 1) < 2**53 else np.int64
                slices = [(queries[:, a:b].astype(exact) @ x[:, a:b].astype(exact).T).astype(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                other = query_ids[:, None] != own
                if least is None:
                    chosen = np.zeros(other.shape, bool)
                    for s in slices:
                        s = np.where(other, s, LOWEST)
                        top = np.argpartition(-s, min(k, s.shape[1]) - 1, axis=1)[:, :k]
                        np.put_along_axis(chosen, top, True, axis=1)
                    q, r = np.nonzero(chosen & other)
                else:
                    q, r = np.nonzero(np.any([s >= -(-least // SLICES)[:, None] for s in slices], axis=0) & other)
                score = sum(s[q, r] for s in slices)
                if least is not None:
                    q, r, score = (c[score >= least[q]] for c in (q, r, score))
                held = [np.r_[a, b] for a, b in zip(held, (q, own[r], score), strict=True)]
                if len(held[0]) > 500_000:
                    keep = _best(held[0], held[2], held[1], k)
                    held = [c[keep] for c in held]
        keep = _best(held[0], held[2], held[1], k)
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[held[0][keep]], "id": held[1][keep], "score": held[2][keep]})

    return rows.mapInArrow(run, "query_id bigint, id bigint, score bigint")


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` rows with the highest inner product, the query's own id left out.

    Both tables have an integer ``id``, unique among the queries, and
    ``vector``, an array of whole numbers. Ties go to the smaller id; a query
    with fewer than ``k`` other rows gets them all. Rows with a null vector,
    or a null or non-finite component, take no part. Queries are searched in
    blocks of about ``QUERY_BLOCK``, each against all rows, so no task and no
    broadcast grows with the tables. Returns query_id, rank, id, score.
    """
    whole = F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    queries, rows = (t.select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>")).filter(whole) for t in (queries, rows))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        dims = int(own["vector"].map(len).max()) if len(own) else 0
        ids, vectors = own["id"].to_numpy(np.int64), matrix(own["vector"], dims)
        first = _ranked(_pass(rows, ids, vectors, k, None), k)
        reached = first.filter(F.col("rank") == k).select("query_id", "score").toPandas().set_index("query_id")["score"]
        cutoffs = reached.reindex(ids, fill_value=LOWEST // 4).to_numpy(np.int64)
        found.append(staged(_ranked(_pass(rows, ids, vectors, k, cutoffs), k), "top-k"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of each vector whose id is divisible by ``every``, components in 256ths."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256)).otherwise(x).cast("double"))
    rows = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return exact_top_k(rows.filter(F.col("id") % every == 0), rows, k).withColumnRenamed("id", "vec_id")
