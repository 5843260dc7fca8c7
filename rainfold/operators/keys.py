"""Dense, repeatable surrogate ids (1..n without gaps) that scale past one task.

A global ``row_number`` runs in a single task, and ``monotonically_increasing_id``
leaves gaps and depends on partitioning.  Instead rows are split into buckets,
rows per bucket are counted (a tiny aggregate), a running sum of those counts
gives each bucket its offset, and ``row_number`` runs within each bucket.

* Ordered ids: the bucket is a caller-supplied expression that is monotone in
  the id order (for example the date of a date-ordered table), so the result
  equals a global ``row_number`` over that order.
* Open ids (any assignment allowed): the bucket is a hash of the whole row and
  rows are ordered by every column, so the id of a row depends only on the
  table's content, never on partitioning or task timing.  Reruns on unchanged
  input therefore give identical tables, and a recomputed partition after a
  lost executor gets the same ids.

The offsets table has one row per non-empty bucket, bounded by ``buckets`` for
open ids and by the number of distinct bucket values for ordered ids, so it
is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 16


def assign_surrogate_key(df: DataFrame, id_col: str = "id", order_by: list[str] | None = None,
                         bucket: Column | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Prepend ``id_col`` holding 1..n.

    ``order_by`` names the columns (ascending, NULLs first) that fix the id
    order; ``bucket`` must then be monotone in that order.  Without
    ``order_by`` the assignment is open and content-determined.
    """
    cols = df.columns
    if order_by is None:
        order_cols = cols
        bucket_expr = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(buckets))
    else:
        order_cols = list(order_by) + [c for c in cols if c not in order_by]
        bucket_expr = bucket if bucket is not None else F.lit(0)
    tagged = df.withColumn("_bucket", bucket_expr)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_bucket").alias("_b"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), tagged["_bucket"].eqNullSafe(offsets["_b"]))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_cols])
    return joined.select((F.col("_offset") + F.row_number().over(within)).cast("bigint").alias(id_col),
                         *[F.col(f"`{c}`") for c in cols])
