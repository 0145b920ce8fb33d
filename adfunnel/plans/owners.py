"""Which person used each device, and from when to when.

The first load of a day keeps its sightings, one small row for each device, time and ID
number, partitioned by day. A late sighting can split a period, extend it or join two, so
the periods of all devices that a load touches are worked out again from their
sightings, and only the buckets of these devices are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.clock import MS_PER_DAY
from adfunnel.functions.payload import payload_map
from adfunnel.functions.text import only_zeros_and_dashes
from adfunnel.operators.sinks import read_days, write_days
from adfunnel.operators.stages import status_is
from adfunnel.plans.identity import FULL_ID_PATTERN
from adfunnel.plans.upserts import DEFAULT_BUCKETS, key_bucket, replace_keys
from adfunnel.sources.tables import CatalogTable, read_release_log

OWNER_COLUMNS = ("device_num", "idcard", "valid_from", "valid_to")


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


SIGHTING_SCHEMA = _schema(device_num=T.StringType(), ct=T.LongType(), idcard=T.StringType(), bdp_day=T.StringType())
OWNER_SCHEMA = _schema(
    device_num=T.StringType(), idcard=T.StringType(), valid_from=T.LongType(), valid_to=T.LongType(), bucket=T.IntegerType()
)


def sightings_of(log: DataFrame) -> DataFrame:
    """Target-customer rows that tie a real device to a complete ID number at a known time, each once."""
    rows = log.where(status_is("01") & F.col("ct").isNotNull() & ~only_zeros_and_dashes("device_num"))
    seen = rows.select("device_num", "ct", payload_map(F.col("exts"))["idcard"].alias("idcard"), "bdp_day")
    return seen.where(F.col("idcard").rlike(FULL_ID_PATTERN)).distinct()


def owner_periods(sightings: DataFrame) -> DataFrame:
    """(device_num, idcard, valid_from, valid_to): each unbroken run of one ID number on a device.

    Of several ID numbers at one time the smallest counts. Sightings that repeat the one before are dropped within
    each day first, side by side, so that a busy device brings few rows to the ordering over all its days.
    """
    single = sightings.groupBy("device_num", "ct").agg(F.min("idcard").alias("idcard"))

    def changes(rows: DataFrame, *part) -> DataFrame:
        before = F.lag("idcard").over(Window.partitionBy("device_num", *part).orderBy("ct"))
        return rows.withColumn("before", before).where(~F.col("idcard").eqNullSafe(F.col("before"))).drop("before")

    starts = changes(changes(single, F.floor(F.col("ct") / MS_PER_DAY)))
    until = F.lead("ct").over(Window.partitionBy("device_num").orderBy("ct"))
    return starts.select("device_num", "idcard", F.col("ct").alias("valid_from"), until.alias("valid_to"))


def upsert_device_owners(spark: SparkSession, tables: str | CatalogTable, days: list[str], sightings_path: str, owners_path: str,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``days`` of the log into the history of device owners; returns the whole history."""
    columns = SIGHTING_SCHEMA.names
    write_days(sightings_of(read_release_log(spark, tables, days)), sightings_path, target_columns=columns, distinct=True)
    sightings = read_days(spark, sightings_path, SIGHTING_SCHEMA)
    touched = sightings.where(F.col("bdp_day").isin(sorted(set(days)))).select("device_num").distinct()
    periods = owner_periods(sightings.join(touched, "device_num", "left_semi"))
    fresh = periods.withColumn("bucket", key_bucket("device_num", buckets))
    return replace_keys(fresh, touched, owners_path, OWNER_SCHEMA, "device_num").select(*OWNER_COLUMNS)
