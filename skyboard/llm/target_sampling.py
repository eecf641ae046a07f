"""Draw the documents that look most like a target corpus, by importance weights.

Both corpora are counted into hashed word-run buckets. A document's weight is
the sum of its buckets' log ratios of target to source; random noise of the
Gumbel distribution turns the highest scores into a draw without replacement.
The score that is just drawn is found by distributed quickselect, so that only
the documents drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import WordCache, map_texts, read, staged, text_chunks
from skyboard.operators.feed import global_positions

#: Maps bytes of UTF-8: A-Z to lower case, other ASCII characters than letters and digits to a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Rows of the table tried as borders in each round of quickselect.
PIVOTS = 24


class _Features:
    """Hash buckets of the runs of 1 to ``longest`` consecutive words of each text."""

    def __init__(self, longest: int, buckets: int) -> None:
        self.longest, self.buckets, self.cache = longest, buckets, WordCache()

    def of(self, texts: list[str]) -> tuple[list[int], list[np.ndarray]]:
        """Each text's number of words, and the buckets of its runs, repeats included."""
        words = [t.encode().translate(WORD_BYTES).split() for t in texts]
        runs = [
            [*w, *(b" ".join(w[k : k + n]) for n in range(2, self.longest + 1) for k in range(len(w) - n + 1))]
            for w in words
        ]
        self.cache.learn(runs, lambda new: [zlib.crc32(run) % self.buckets for run in new])
        return list(map(len, words)), [np.fromiter(map(self.cache.__getitem__, r), np.int64, len(r)) for r in runs]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; ``texts`` has id and text.

    Each task adds up its own counts first. The result has ``buckets``
    numbers, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = _Features(longest, buckets), np.zeros(buckets, np.int64)
        for _, chunk in text_chunks(batches):
            for found in features.of(chunk)[1]:
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one occurrence of each bucket adds to a weight: 1000 times the smoothed log ratio, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _value(key: Row, like: DataFrame) -> Column:
    """A key that was fetched, as a literal of the column's own type."""
    return F.struct(*map(F.lit, key)).cast(like.schema["key"].dataType)


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> Row | None:
    """The ``k``-th smallest value of the column ``key``, a struct whose values are unique; None if
    there are fewer.

    Each round takes random keys as pivots and counts exactly how many rows
    lie below and at each. Only the span between two pivots that holds the
    ``k``-th key is searched further, so a table of n rows takes about
    log n / log ``pivots`` rounds and no more than the pivots reach the driver.
    """
    left = k
    while left > 0:
        tried = sorted(r.key for r in rows.select("key").orderBy(F.rand()).limit(pivots).collect())
        if not tried:
            return None
        border = [_value(p, rows) for p in tried]
        below = [F.count_if(F.col("key") < b).alias(f"b{n}") for n, b in enumerate(border)]
        upto = [F.count_if(F.col("key") <= b).alias(f"u{n}") for n, b in enumerate(border)]
        counts = rows.agg(*below, *upto).first()
        passed = [n for n in range(len(tried)) if counts[f"u{n}"] < left]
        reached = [n for n in range(len(tried)) if counts[f"u{n}"] >= left]
        if reached and counts[f"b{reached[0]}"] < left:
            return tried[reached[0]]
        if reached:
            rows = rows.filter(F.col("key") < border[reached[0]])
        if passed:
            rows = rows.filter(F.col("key") > border[passed[-1]])
            left -= counts[f"u{passed[-1]}"]
    return None


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000,
    min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Weights of all rows of ``docs``, and the ranks of those drawn.

    ``target`` has a column ``text``. Features are the runs of 1 to
    ``longest`` consecutive words, in lower case as far as A-Z go; words are
    runs of ASCII letters, digits and other characters beyond ASCII. Of the
    rows with ``min_words`` words or more, ``percent`` in a hundred are drawn
    (rounded down): those with the highest scores, ties to the smaller id.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank``, which
    is null for rows not drawn. Null and empty texts have no features and
    weight 0. Rows that repeat an id are drawn one by one, equal scores in any
    order; rows with a null id have no score and are never drawn. Other
    columns are ignored; an empty table gives an empty one, and an empty
    ``target`` is as good as one with every bucket equally often.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = target.select(F.lit(0).alias("id"), "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(wanted, longest, buckets))
    state: dict = {}

    def weigh(ids: list, texts: list[str]) -> dict[str, list]:
        features = state.setdefault("features", _Features(longest, buckets))
        words, found = features.of(texts)
        return {"id": ids, "n_words": words, "n_features": list(map(len, found)), "weight": [int(gains[f].sum()) for f in found]}

    weighed = map_texts(docs, ["id", "text"], weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((draw.cast("bigint") + 0.5) / 4294967296)))
    scored = staged(
        weighed.withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}), "weights"
    )
    # Unique, so that quickselect can split any number of equal scores.
    keyed = scored.withColumn("key", F.struct((-F.col("score")).alias("score"), F.col("id"), F.col("row")))
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    count = scored.filter(F.col("n_words") >= min_words).count() * percent // 100
    last = kth_key(keyed.filter(able).select("key"), count)
    # Without such a key none are to be drawn, or there are fewer rows with an id.
    drawn = able & (F.col("key") <= _value(last, keyed) if last else F.lit(count > 0))
    ranked = global_positions(keyed.filter(drawn), [F.col("key").asc()], "rank", "bigint")
    rest = keyed.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark's texts; a tenth of the longer ones is drawn."""
    return draw_like_target(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
