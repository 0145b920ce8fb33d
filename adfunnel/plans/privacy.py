"""Keep people's data private: an export without identities, and erasure on request.

Neither a secret nor an ID number ever becomes a literal of a query, because Spark prints
literals in its plans and writes them to its event log. The secret reaches the executors inside a function,
ID numbers in a table.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.payload import payload_map
from adfunnel.operators.components import require_checkpoint_dir
from adfunnel.operators.replacement import finish_replacement, replace_partitions, staged_folders
from adfunnel.operators.sinks import read_days, write_days
from adfunnel.operators.stages import status_is
from adfunnel.schema import CUSTOMER_SCHEMA, DAY_COL, LOG_SCHEMA
from adfunnel.sources.tables import read_customer_store, read_table

SHARED_COLUMNS = (
    "device_type", "sources", "channels", "age", "gender", "area_code", "matter_id", "model_code", "model_version", "aid", DAY_COL,
)
EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("person_key", "device_key")] + [CUSTOMER_SCHEMA[c] for c in SHARED_COLUMNS]
)


def pseudonym(original: Column, secret: str, purpose: str) -> Column:
    """A key for each text, NULL for NULL: HMAC-SHA-256 under ``secret``.

    Without the secret nobody can tell the original, not even by trying every possible one. Keys made
    for different purposes can't be matched with each other.
    """
    own_secret = hmac.digest(secret.encode(), purpose.encode(), hashlib.sha256)

    @F.pandas_udf("string")
    def keyed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            keys = {t: hmac.new(own_secret, t.encode(), hashlib.sha256).hexdigest() for t in texts.dropna().unique()}
            yield texts.map(keys).astype(object).where(texts.notna(), None)

    return keyed(original)


def export_masked_customers(spark: SparkSession, tables: str, secret: str, target: str, days: Iterable[str] | None = None) -> DataFrame:
    """Write the stored customer table to ``target`` with keys in the place of ID numbers and devices.

    Session ids, coordinates and event times are left out. Only the days exported are replaced.
    """
    if not secret:
        raise ValueError("the secret is empty")
    rows = read_customer_store(spark, tables, days).select(
        pseudonym(F.col("idcard"), secret, "person").alias("person_key"),
        pseudonym(F.col("device_num"), secret, "device").alias("device_key"),
        *SHARED_COLUMNS,
    )
    write_days(rows, target, target_columns=EXPORT_SCHEMA.names)
    return read_days(spark, target, EXPORT_SCHEMA, days)


def bare_id(idcard: Column) -> Column:
    """An ID number without anything but its digits and X: full-width digits count, x is X; NULL if nothing is left."""
    ascii_id = F.translate(idcard, "０１２３４５６７８９x", "0123456789X")
    return F.nullif(F.regexp_replace(ascii_id, "[^0-9X]", ""), F.lit(""))


def _empty_day(spark: SparkSession, path: str, schema: T.StructType, day: str) -> None:
    """Leave a day without rows; overwriting with no rows at all would keep the stored ones."""
    columns = T.StructType([f for f in schema if f.name != DAY_COL])
    spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DAY_COL}={day}")


def erase_people(spark: SparkSession, people: DataFrame, log_path: str, store_path: str) -> DataFrame:
    """Remove every session of ``people`` from the log and the stored customer table, both partitioned by day.

    ``people`` has a column ``idcard``. A session goes with all its rows, from both tables, if a target-customer
    row of it has one of these ID numbers. Only days that lose rows are rewritten, and a rerun after a stop
    finishes the work. Returns (table_name, bdp_day, kept, removed) for every day held before.

    Rows could survive in folders that a stopped replacement left in a table. The library deletes only
    what the same run made, so it raises an error that names such folders before it changes anything.
    """
    require_checkpoint_dir(spark)
    tables = {"release_log": (log_path, LOG_SCHEMA), "customer_store": (store_path, CUSTOMER_SCHEMA)}
    for path, schema in tables.values():
        finish_replacement(spark, path, schema, DAY_COL)
    left = [folder for path, _ in tables.values() for folder in staged_folders(spark, path)]
    if left:
        raise RuntimeError(f"remove these folders of stopped writers first, they may hold rows to erase: {left}")

    log, store = (read_table(spark, path, schema) for path, schema in tables.values())
    named = log.where(status_is("01")).select("release_session", payload_map(F.col("exts"))["idcard"].alias("idcard"))
    named = named.unionByName(store.select("release_session", "idcard")).withColumn("bare", bare_id(F.col("idcard")))
    wanted = people.select(bare_id(F.col("idcard")).alias("bare")).where("bare is not null").distinct()
    sessions = named.join(wanted, "bare", "left_semi").select("release_session").distinct().checkpoint()

    marked = sessions.withColumn("listed", F.lit(True))
    report = []
    for name, (path, schema) in tables.items():
        rows = read_table(spark, path, schema)
        days = rows.select("release_session", DAY_COL).join(marked, "release_session", "left").groupBy(DAY_COL)
        counts = days.agg(F.count_if(F.col("listed").isNull()), F.count("listed")).collect()
        report += [(name, *row) for row in counts]
        losing = [day for day, kept, removed in counts if kept and removed]
        if losing:
            rest = rows.where(F.col(DAY_COL).isin(losing)).join(sessions, "release_session", "left_anti")
            replace_partitions(rest.select(*schema.names), path, DAY_COL)
        for day in (day for day, kept, removed in counts if removed and not kept):
            _empty_day(spark, path, schema, day)
    return spark.createDataFrame(report, "table_name string, bdp_day string, kept long, removed long")
