"""Device reports: first sightings, activity, retention, skew and busiest ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.days import parse_day_strict
from adfunnel.operators.funnel import ratio
from adfunnel.operators.stages import valid_status
from adfunnel.operators.topk import top_k_per_group
from adfunnel.sources.tables import read_release_log


def _devices(log: DataFrame) -> DataFrame:
    return log.where(F.col("device_num").isNotNull())


def daily_new_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Devices first seen on each arrival day, next to the day's active devices."""
    log = read_release_log(spark, tables)
    active_pairs = _devices(log).select("device_num", "bdp_day").distinct()
    firsts = active_pairs.groupBy("device_num").agg(F.min("bdp_day").alias("bdp_day"))
    new = firsts.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("new_devices"))
    active = active_pairs.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("active_devices"))
    days = log.select("bdp_day").distinct()
    return (
        days.join(new, "bdp_day", "left")
        .join(active, "bdp_day", "left")
        .select(
            "bdp_day",
            F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices"),
            F.coalesce("active_devices", F.lit(0)).cast("bigint").alias("active_devices"),
        )
    )


def device_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, rows and deepest valid stage of every device per day."""
    log = _devices(read_release_log(spark, tables))
    return log.groupBy("device_num", "bdp_day").agg(
        F.countDistinct("release_session").alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(valid_status(), F.col("release_status"))).alias("max_stage"),
    )


def device_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's active devices active again one and seven days later.

    One aggregation, no join: every (device, day) row also stands in for
    "this device came back" on the day before and seven days before. Grouping
    by (device, day) then shows, per active day, whether the device returned
    after one and after seven days. Map-side combining folds repeated rows
    before the shuffle, and keys are (device, day) pairs, so the placeholder
    device spreads over as many groups as it has days.
    """
    log = read_release_log(spark, tables)
    d = parse_day_strict("bdp_day")
    marks = F.array(
        F.struct(F.col("bdp_day").alias("day"), F.lit(0).alias("lag")),
        F.struct(F.date_sub(d, 1).cast("string").alias("day"), F.lit(1).alias("lag")),
        F.struct(F.date_sub(d, 7).cast("string").alias("day"), F.lit(7).alias("lag")),
    )
    per_device_day = (
        _devices(log)
        .select("device_num", F.explode(marks).alias("m"))
        .groupBy("device_num", F.col("m.day").alias("bdp_day"))
        .agg(
            F.max(F.col("m.lag") == 0).alias("active"),
            F.max(F.col("m.lag") == 1).alias("back_1d"),
            F.max(F.col("m.lag") == 7).alias("back_7d"),
        )
        .where(F.col("active"))
    )
    counts = per_device_day.groupBy("bdp_day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("back_1d"), F.lit(1))).alias("back_1d"),
        F.count(F.when(F.col("back_7d"), F.lit(1))).alias("back_7d"),
    )
    days = log.select("bdp_day").distinct()
    out = days.join(counts, "bdp_day", "left").select(
        "bdp_day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("active", "back_1d", "back_7d")],
    )
    return out.select("*", ratio("back_1d", "active").alias("rate_1d"), ratio("back_7d", "active").alias("rate_7d"))


def device_skew_report(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Devices (NULL as one group) holding at least ``min_share`` of all rows.

    The total is one count; row counts per device come from one partially
    aggregated pass. At most
    ``1 / min_share`` devices can qualify, so the heavy set has a proven size
    bound and is broadcast back to the log to count their sessions and days.
    """
    if not 0.0 < min_share <= 1.0:
        raise ValueError("min_share must lie in (0, 1]")
    log = read_release_log(spark, tables)
    total = log.count()
    counts = log.groupBy("device_num").agg(F.count(F.lit(1)).alias("rows"))
    heavy = counts.where(F.col("rows") >= F.lit(total * min_share)).select(
        "device_num", "rows", (F.col("rows") / F.lit(total)).alias("share")
    )
    heavy_keys = F.broadcast(heavy.select(F.col("device_num").alias("__d")))
    detail = (
        log.join(heavy_keys, log["device_num"].eqNullSafe(heavy_keys["__d"]), "inner")
        .groupBy("__d")
        .agg(F.countDistinct("release_session").alias("sessions"), F.countDistinct("bdp_day").alias("days"))
    )
    return heavy.join(detail, heavy["device_num"].eqNullSafe(detail["__d"]), "left").select(
        "device_num", "rows", "share", "sessions", "days"
    )


def device_day_counts(log: DataFrame) -> DataFrame:
    """Rows per (day, non-null device) next to all rows of the day (NULL devices included)."""
    per_device = _devices(log).groupBy("bdp_day", "device_num").agg(F.count(F.lit(1)).alias("rows"))
    totals = log.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("day_rows"))
    return per_device.join(totals, "bdp_day")


def top_devices_daily(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with most rows per day and their share of the day's rows."""
    counts = device_day_counts(read_release_log(spark, tables))
    top = top_k_per_group(
        counts, ["bdp_day"], [F.col("rows").desc(), F.col("device_num").asc()], k, ["device_num"]
    )
    return top.select("bdp_day", "rank", "device_num", "rows", (F.col("rows") / F.col("day_rows")).alias("share"))


# Result SQL (DuckDB dialect) stating what each device report returns.
DAILY_NEW_DEVICES_SQL = """
WITH a AS (SELECT DISTINCT device_num, bdp_day FROM release_log WHERE device_num IS NOT NULL),
f AS (SELECT device_num, min(bdp_day) AS bdp_day FROM a GROUP BY device_num),
days AS (SELECT DISTINCT bdp_day FROM release_log)
SELECT d.bdp_day,
  (SELECT count(*) FROM f WHERE f.bdp_day = d.bdp_day) AS new_devices,
  (SELECT count(*) FROM a WHERE a.bdp_day = d.bdp_day) AS active_devices
FROM days d
"""

DEVICE_DAILY_ACTIVITY_SQL = """
SELECT device_num, bdp_day, count(DISTINCT release_session) AS sessions, count(*) AS rows,
  max(release_status) FILTER (WHERE release_status IN ('00','01','02','03','04','05','06')) AS max_stage
FROM release_log WHERE device_num IS NOT NULL GROUP BY device_num, bdp_day
"""

DEVICE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT device_num, bdp_day, CAST(bdp_day AS DATE) AS d FROM release_log
           WHERE device_num IS NOT NULL),
days AS (SELECT DISTINCT bdp_day FROM release_log),
c AS (SELECT a.bdp_day, count(*) AS active,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.device_num = a.device_num
                                       AND b.d = a.d + INTERVAL 1 DAY)) AS back_1d,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.device_num = a.device_num
                                       AND b.d = a.d + INTERVAL 7 DAY)) AS back_7d
      FROM a GROUP BY a.bdp_day),
o AS (SELECT days.bdp_day, coalesce(active, 0) AS active, coalesce(back_1d, 0) AS back_1d,
        coalesce(back_7d, 0) AS back_7d FROM days LEFT JOIN c ON c.bdp_day = days.bdp_day)
SELECT *, CASE WHEN active <> 0 THEN CAST(back_1d AS DOUBLE) / active END AS rate_1d,
          CASE WHEN active <> 0 THEN CAST(back_7d AS DOUBLE) / active END AS rate_7d
FROM o
"""

DEVICE_SKEW_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total FROM release_log),
c AS (SELECT device_num, count(*) AS rows, count(DISTINCT release_session) AS sessions,
        count(DISTINCT bdp_day) AS days FROM release_log GROUP BY device_num)
SELECT device_num, rows, CAST(rows AS DOUBLE) / total AS share, sessions, days
FROM c, t WHERE rows >= total * 0.01
"""

TOP_DEVICES_DAILY_SQL = """
WITH c AS (SELECT bdp_day, device_num, count(*) AS rows FROM release_log WHERE device_num IS NOT NULL
           GROUP BY 1, 2),
t AS (SELECT bdp_day, count(*) AS day_rows FROM release_log GROUP BY 1),
r AS (SELECT c.*, t.day_rows,
        CAST(row_number() OVER (PARTITION BY c.bdp_day ORDER BY rows DESC, device_num ASC) AS INTEGER) AS rank
      FROM c JOIN t ON c.bdp_day = t.bdp_day)
SELECT bdp_day, rank, device_num, rows, CAST(rows AS DOUBLE) / day_rows AS share FROM r WHERE rank <= 10
"""
