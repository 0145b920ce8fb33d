"""Keyed tables merged day by day: registered users by phone, device profiles by device.

Both tables are stored partitioned by a hash bucket of their key. A load
touches only the buckets of keys it brings, rewriting each touched bucket
whole with dynamic partition overwrite, so loads are idempotent and the merge
rules make the result independent of load order:

* registered users are recomputed, for touched phones, from a day-partitioned
  fact table of (day, phone, session, device, first and last time). Replacing
  a day's facts and re-aggregating gives exact distinct counts however days
  are loaded, repeated or reordered;
* a device profile keeps the row with the largest (ct, session, day), so an
  older row never replaces a newer one.

The merged buckets are published as a whole before they replace those that they were read
from, so a stop at any time loses no key (see ``adfunnel.operators.replacement``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.idcard import age, gender
from adfunnel.functions.payload import payload_map
from adfunnel.operators.replacement import finish_replacement, read_whole, replace_partitions
from adfunnel.operators.sinks import existing_columns, read_days, write_days
from adfunnel.operators.stages import status_is
from adfunnel.plans.customers import registration_phones
from adfunnel.sources.tables import read_release_log, read_table

DEFAULT_BUCKETS = 64

REGISTRATION_FACT_SCHEMA = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("release_session", T.StringType()),
        T.StructField("device_num", T.StringType()),
        T.StructField("min_ct", T.LongType()),
        T.StructField("max_ct", T.LongType()),
        T.StructField("bdp_day", T.StringType()),
    ]
)

REGISTERED_USER_COLUMNS = ("phone", "first_ct", "last_ct", "first_session", "sessions", "devices")
REGISTERED_USER_SCHEMA = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("first_ct", T.LongType()),
        T.StructField("last_ct", T.LongType()),
        T.StructField("first_session", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("devices", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

DEVICE_PROFILE_COLUMNS = ("device_num", "release_session", "ct", "bdp_day", "idcard", "age", "gender", "area_code")
DEVICE_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("device_num", T.StringType()),
        T.StructField("release_session", T.StringType()),
        T.StructField("ct", T.LongType()),
        T.StructField("bdp_day", T.StringType()),
        T.StructField("idcard", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def registration_facts(log: DataFrame) -> DataFrame:
    """(day, phone, session, device) with first and last time, from registration rows with a time."""
    rows = registration_phones(log.where(F.col("ct").isNotNull()))
    return rows.groupBy("bdp_day", "phone", "release_session", "device_num").agg(
        F.min("ct").alias("min_ct"), F.max("ct").alias("max_ct")
    )


def summarize_registrations(facts: DataFrame) -> DataFrame:
    first = F.min(F.struct("min_ct", "release_session"))
    return facts.groupBy("phone").agg(
        F.min("min_ct").alias("first_ct"),
        F.max("max_ct").alias("last_ct"),
        first["release_session"].alias("first_session"),
        F.countDistinct("release_session").alias("sessions"),
        F.countDistinct("device_num").alias("devices"),
    )


def upsert_registered_users(
    spark: SparkSession,
    tables: str,
    days: list[str],
    facts_path: str,
    users_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Load ``days`` of registrations into the phone-keyed registered-user table."""
    fact_cols = [f.name for f in REGISTRATION_FACT_SCHEMA.fields]
    new_facts = registration_facts(read_release_log(spark, tables, days)).select(*fact_cols)
    write_days(new_facts, facts_path, "overwrite", target_columns=fact_cols, distinct=True)
    facts = read_days(spark, facts_path, REGISTRATION_FACT_SCHEMA)
    touched = facts.where(F.col("bdp_day").isin(sorted(set(days)))).select("phone").distinct()
    fresh = summarize_registrations(facts.join(touched, "phone", "left_semi")).withColumn(
        "bucket", key_bucket("phone", buckets)
    )
    return replace_keys(fresh, touched, users_path, REGISTERED_USER_SCHEMA, "phone").select(*REGISTERED_USER_COLUMNS)


def replace_keys(fresh: DataFrame, touched: DataFrame, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Put ``fresh`` in the place of all rows whose ``key`` is in ``touched``; returns the whole table.

    The table at ``path`` is partitioned by ``bucket``, and only the buckets of ``fresh`` are rewritten.
    """
    spark = fresh.sparkSession
    merged = fresh.select(*schema.names)
    finish_replacement(spark, path, schema, "bucket")
    if existing_columns(spark, path) is not None:
        stored = read_table(spark, path, schema).join(touched, key, "left_anti")
        kept = stored.join(fresh.select("bucket").distinct(), "bucket", "left_semi")
        merged = kept.select(*schema.names).unionByName(merged)
    replace_partitions(merged, path, "bucket")
    return read_whole(spark, path, schema, "bucket")


def latest_target_rows(log: DataFrame, as_of=None) -> DataFrame:
    """Each device's newest target-customer row by (ct, session, day), with its ID fields."""
    rows = log.where(status_is("01") & F.col("device_num").isNotNull() & F.col("ct").isNotNull())
    p = payload_map(F.col("exts"))
    newest = F.max(
        F.struct(
            F.col("ct").alias("ct"),
            F.col("release_session").alias("release_session"),
            F.col("bdp_day").alias("bdp_day"),
            p["idcard"].alias("idcard"),
            p["area_code"].alias("area_code"),
        )
    )
    best = rows.groupBy("device_num").agg(newest.alias("r"))
    return best.select(
        "device_num",
        "r.release_session",
        "r.ct",
        "r.bdp_day",
        "r.idcard",
        age(F.col("r.idcard"), as_of).alias("age"),
        gender(F.col("r.idcard")).alias("gender"),
        "r.area_code",
    )


def merge_profiles(rows: DataFrame) -> DataFrame:
    """Keep, per device, the profile row with the largest (ct, session, day)."""
    order = ["ct", "release_session", "bdp_day"]
    cols = order + [c for c in DEVICE_PROFILE_COLUMNS if c not in order and c != "device_num"]
    best = F.max(F.struct(*[F.col(c) for c in cols]))
    out = [c for c in DEVICE_PROFILE_COLUMNS if c != "device_num"]
    return rows.groupBy("device_num").agg(best.alias("r")).select("device_num", *[f"r.{c}" for c in out])


def upsert_device_profiles(
    spark: SparkSession,
    tables: str,
    days: list[str],
    profile_path: str,
    as_of=None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge ``days`` of target-customer rows into the device-keyed profile table."""
    new = latest_target_rows(read_release_log(spark, tables, days), as_of).withColumn(
        "bucket", key_bucket("device_num", buckets)
    )
    columns = [f.name for f in DEVICE_PROFILE_SCHEMA.fields]
    finish_replacement(spark, profile_path, DEVICE_PROFILE_SCHEMA, "bucket")
    if existing_columns(spark, profile_path) is not None:
        stored = read_table(spark, profile_path, DEVICE_PROFILE_SCHEMA).join(
            new.select("bucket").distinct(), "bucket", "left_semi"
        )
        candidates = stored.select(*columns).unionByName(new.select(*columns))
    else:
        candidates = new.select(*columns)
    merged = merge_profiles(candidates.drop("bucket")).withColumn("bucket", key_bucket("device_num", buckets))
    replace_partitions(merged.select(*columns), profile_path, "bucket")
    return read_whole(spark, profile_path, DEVICE_PROFILE_SCHEMA, "bucket").select(*DEVICE_PROFILE_COLUMNS)
