"""Top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, hash bucket) partitions and only each
bucket's best ``k`` survive; the final ranking then sees at most
``k * buckets`` rows per group. A hot group (one day holding a third of all
devices, say) is therefore spread over ``buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_cols: Sequence[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; ``rank`` is 1..k.

    ``order`` must be a total order (end it with unique tie-breakers) so the
    result is deterministic. ``tie_cols`` spread a group over buckets.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tie_cols]), F.lit(buckets))
    local = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order)
    pre = df.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r")
    final = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
