"""Size checks that guard broadcasts and bound shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting is one cheap job over the (small) side; beyond the bound the plan
    falls back to whatever join Spark picks, usually a shuffled sort-merge join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffle_width(spark, minimum: int = 1) -> int:
    """The session's shuffle width, used when a job names its own partition count."""
    return max(minimum, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
