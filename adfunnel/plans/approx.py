"""Approximate reports: sketches where an estimate is enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.text import clean_channel
from adfunnel.operators.stages import status_in, status_is, valid_status
from adfunnel.sources.tables import read_release_log

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Devices in each day's frequent-items sketch: counts are off by 0.035% of the day's rows at most.
HEAVY_ITEMS_TRACKED = 10_000


def approx_distinct_devices(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct devices per day and valid stage code."""
    log = read_release_log(spark, tables).where(valid_status())
    return log.groupBy("bdp_day", "release_status").agg(
        F.approx_count_distinct("device_num", DISTINCT_RSD).cast("double").alias("devices_est")
    )


def click_delays(log: DataFrame) -> DataFrame:
    """Per clicked-after-exposure session: ms from first exposure to first click and the click's channel.

    The channel is the cleaned channel of the session's earliest click row;
    among rows with that time the smallest non-null channel wins.
    """
    timed = log.where(status_in(["03", "04"]) & F.col("ct").isNotNull())
    is_click = status_is("04")
    click_key = F.when(
        is_click,
        F.struct(
            F.col("ct").alias("ct"),
            clean_channel("channels").isNull().alias("no_channel"),
            clean_channel("channels").alias("channel"),
        ),
    )
    per = timed.groupBy("release_session").agg(
        F.min(F.when(status_is("03"), F.col("ct"))).alias("first_exposure_ct"),
        F.min(click_key).alias("first_click"),
    )
    return per.where(F.col("first_exposure_ct").isNotNull() & F.col("first_click").isNotNull()).select(
        "release_session",
        F.col("first_click.channel").alias("channel"),
        (F.col("first_click.ct") - F.col("first_exposure_ct")).alias("ms_to_click"),
    )


def approx_click_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of exposure-to-click time per channel."""
    delays = click_delays(read_release_log(spark, tables))
    q = F.percentile_approx("ms_to_click", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        delays.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "channel",
            "sessions",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_heavy_devices(
    spark: SparkSession, tables: str, report_share: float = 0.0075, tracked: int = HEAVY_ITEMS_TRACKED
) -> DataFrame:
    """Devices holding a large share of each day's rows.

    One pass keeps a frequent-items sketch of bounded size per day, merged from all
    tasks. An estimate is off by at most ``3.5 / tracked`` of the day's rows, far less
    than the gap between ``report_share`` and the shares that must or must not be listed.
    """
    if not 3.5 / tracked < report_share <= 1:
        raise ValueError("report_share must exceed the error of the sketch")
    most = int(1 / report_share) + 2  # shares add up to one; null may take a place
    daily = read_release_log(spark, tables).groupBy("bdp_day").agg(
        F.expr(f"approx_top_k(device_num, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("day_rows")
    )
    return (
        daily.select("bdp_day", "day_rows", F.explode("top").alias("device"))
        .select("bdp_day", F.col("device.item").alias("device_num"), (F.col("device.count") / F.col("day_rows")).alias("share_est"))
        .where(F.col("device_num").isNotNull() & (F.col("share_est") >= F.lit(report_share)))
    )
