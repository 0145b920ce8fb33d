"""Driver-side view of one reload range.

The day list is computed by the same Column expressions the distributed jobs
use (``adfunnel.functions.days``), evaluated once on a one-row frame, so a
range means the same thing everywhere. It is as long as the range, never as
large as the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.days import RANGE_OK, range_days, range_status

log = logging.getLogger(__name__)


def expand_range(spark: SparkSession, begin: str | None, end: str | None, include_end: bool = False) -> list[str]:
    """The ISO days a reload of ``begin``..``end`` covers; empty for an unusable range."""
    row = (
        spark.range(1)
        .select(
            range_status(F.lit(begin).cast("string"), F.lit(end).cast("string")).alias("status"),
            range_days(F.lit(begin).cast("string"), F.lit(end).cast("string"), include_end)
            .cast("array<string>")
            .alias("days"),
        )
        .first()
    )
    if row["status"] != RANGE_OK:
        log.warning("range %r..%r is %s; nothing is loaded", begin, end, row["status"])
        return []
    return list(row["days"])
