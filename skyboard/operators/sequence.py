"""Neighbouring rows in an order, without gathering a whole key's history in one task.

``lag`` over a window partitioned by the key alone puts all rows of a key
(a hub's every snapshot, say) into one task. Here rows are first bucketed
(for example by day): the window runs per (key, bucket), and the first row
of a bucket takes the last row of the nearest earlier bucket, found by a
second window over per-bucket summaries, which hold one row per key and
bucket. Both windows stay bounded by one bucket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
    following: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column from the previous row per key.

    ``order`` must make rows unique within a key and ``bucket`` must be
    monotone in it (a day of the first order column, for example). With
    ``following`` the next row is taken instead. A key's first (or last)
    row gets nulls, and ``prefix + "exists"`` tells it apart from a
    neighbour whose values are null.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = "_bucket"
    base = df.withColumn(b, bucket)
    sort = [F.col(c).desc() if following else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    within = base.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    pick = F.min_by if following else F.max_by
    ends = base.groupBy(*keys, b).agg(pick(F.struct(*carry), F.struct(*order)).alias("_end"))
    wb = Window.partitionBy(*keys).orderBy(F.col(b).desc() if following else F.col(b).asc())
    before = ends.select(*keys, b, F.lag("_end").over(wb).alias("_before"))
    joined = within.join(before, [*keys, b], "left")
    out = [
        F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
        for c in carry
    ]
    exists = F.when(F.col("_first"), F.col("_before").isNotNull()).otherwise(F.lit(True)).alias(prefix + "exists")
    return joined.select(*df.columns, *out, exists)
