"""One wide row for each delivery session, kept up to date day by day.

Every column is a minimum or a maximum over the session's rows, so a stored row and the
rows of a day merge into the same result whatever the order, and merging a day twice
changes nothing. The log of earlier days is never read again.

The table is partitioned by the day under which a session was first stored. That day
never changes, so a load rewrites only the days whose sessions it completes, usually its own
and the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.payload import payload_map
from adfunnel.functions.text import clean_channel
from adfunnel.operators.components import require_checkpoint_dir
from adfunnel.operators.replacement import finish_replacement, read_whole, replace_partitions
from adfunnel.operators.sinks import existing_columns
from adfunnel.operators.stages import status_is
from adfunnel.sources.tables import CatalogTable, read_release_log, read_table

STAGE_TIMES = {
    "target_ct": "01", "bid_ct": "02", "exposure_ct": "03", "click_ct": "04", "arrival_ct": "05", "register_ct": "06",
}
JOURNEY_COLUMNS = (
    "release_session", "first_day", "last_day", "device_num", "sources", "channel", "matter_id", *STAGE_TIMES,
)
STORED_DAY = "stored_day"
JOURNEY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in STAGE_TIMES else T.StringType()) for c in (*JOURNEY_COLUMNS, STORED_DAY)]
)


def merge_journeys(rows: DataFrame, *also: str) -> DataFrame:
    """Fold rows of the same session, which agree in the columns ``also``, into one."""
    folded = [(F.max if c == "last_day" else F.min)(c).alias(c) for c in JOURNEY_COLUMNS[1:]]
    return rows.groupBy("release_session", *also).agg(*folded)


def journeys_of(log: DataFrame) -> DataFrame:
    """The journeys that these log rows tell of: first time at each stage, days, and smallest value of each attribute."""
    matter = F.when(status_is("01"), payload_map(F.col("exts"))["matter_id"])
    times = {name: F.when(status_is(code), F.col("ct")) for name, code in STAGE_TIMES.items()}
    rows = log.withColumns(
        {"first_day": F.col("bdp_day"), "last_day": F.col("bdp_day"), "channel": clean_channel("channels"), "matter_id": matter, **times}
    )
    return merge_journeys(rows)


def upsert_session_journeys(spark: SparkSession, tables: str | CatalogTable, days: list[str], path: str) -> DataFrame:
    """Merge ``days`` of the log into the journey table at ``path``; returns the whole table."""
    require_checkpoint_dir(spark)
    fresh = journeys_of(read_release_log(spark, tables, days)).withColumn(STORED_DAY, F.col("first_day"))
    finish_replacement(spark, path, JOURNEY_SCHEMA, STORED_DAY)
    if existing_columns(spark, path) is not None:
        stored = read_table(spark, path, JOURNEY_SCHEMA)
        known = stored.select("release_session", F.col(STORED_DAY).alias("known_day"))
        fresh = fresh.join(known, "release_session", "left").withColumn(STORED_DAY, F.coalesce("known_day", STORED_DAY))
        fresh = fresh.drop("known_day").checkpoint()
        touched = stored.join(fresh.select(STORED_DAY).distinct(), STORED_DAY, "left_semi")
        fresh = merge_journeys(touched.unionByName(fresh), STORED_DAY)
    replace_partitions(fresh.select(*JOURNEY_SCHEMA.names), path, STORED_DAY)
    return read_whole(spark, path, JOURNEY_SCHEMA, STORED_DAY).select(*JOURNEY_COLUMNS)
