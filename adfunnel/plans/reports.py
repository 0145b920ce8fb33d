"""Daily volume and funnel reports over the session log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.functions.clock import event_hour, hour_of_day
from adfunnel.functions.text import clean_channel
from adfunnel.operators.funnel import funnel_counts, ratio
from adfunnel.operators.stages import status_is, valid_status
from adfunnel.operators.topk import top_k_per_group
from adfunnel.sources.tables import read_release_log

# Output column of each stage in the funnel reports, in funnel order.
FUNNEL_COLUMNS = (
    ("00", "non_targets"),
    ("01", "targets"),
    ("02", "bids"),
    ("03", "exposures"),
    ("04", "clicks"),
    ("05", "arrivals"),
    ("06", "registrations"),
)


def stage_counts(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct sessions and distinct non-null devices per key."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("release_session").alias("sessions"),
        F.countDistinct("device_num").alias("devices"),
    )


def daily_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, sessions and devices per arrival day and stage code; bad codes are their own groups."""
    log = read_release_log(spark, tables)
    return stage_counts(log, ["bdp_day", "release_status"]).select(
        "bdp_day", "release_status", "rows", "sessions", "devices"
    )


def channel_funnel(log: DataFrame) -> DataFrame:
    stages = FUNNEL_COLUMNS[1:]
    keyed = log.select("bdp_day", clean_channel("channels").alias("channel"), "release_status", "release_session")
    counts = funnel_counts(keyed, ["bdp_day", "channel"], stages)
    return counts.select(
        "bdp_day", "channel", *[n for _, n in stages], ratio("clicks", "exposures").alias("click_rate")
    )


def funnel_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sessions per stage and click rate per day and cleaned channel."""
    return channel_funnel(read_release_log(spark, tables))


def channel_funnel_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """The channel funnel by ISO week, with each figure's relative change from the calendar week before.

    A change is null where that week has no row for the channel or its figure is zero.
    Rows whose arrival day is no real day are left out.
    """
    stages = FUNNEL_COLUMNS[1:]
    day = F.when(F.col("bdp_day").rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.col("bdp_day").try_cast("date"))
    keyed = read_release_log(spark, tables).select(
        F.trunc(day, "week").alias("week"), clean_channel("channels").alias("channel"), "release_status", "release_session"
    )
    counts = funnel_counts(keyed.where("week is not null"), ["week", "channel"], stages)
    counts = counts.withColumn("click_rate", ratio("clicks", "exposures"))
    figures = [*[name for _, name in stages], "click_rate"]
    by_week = Window.partitionBy("channel").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    changes = [(ratio(F.col(f), F.when(follows, F.lag(f).over(by_week))) - 1).alias(f"{f}_change") for f in figures]
    return counts.select(F.col("week").cast("string").alias("week_start"), "channel", *figures, *changes)


def hourly_click_rate_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions exposed per channel and UTC hour of the day, and how many of them clicked at any time."""
    log = read_release_log(spark, tables)
    exposed = (
        log.where(status_is("03") & F.col("ct").isNotNull())
        .select(clean_channel("channels").alias("channel"), hour_of_day("ct").alias("hour"), "release_session")
        .distinct()
    )
    clicked = log.where(status_is("04")).select("release_session").distinct().withColumn("clicked", F.lit(1))
    counts = exposed.join(clicked, "release_session", "left").groupBy("channel", "hour")
    counts = counts.agg(F.count(F.lit(1)).alias("exposures"), F.count("clicked").alias("clicks"))
    return counts.withColumn("click_rate", ratio("clicks", "exposures"))


def funnel_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sessions per stage and click rate per day and traffic source."""
    stages = FUNNEL_COLUMNS[1:]
    log = read_release_log(spark, tables)
    counts = funnel_counts(log, ["bdp_day", "sources"], stages)
    return counts.select(
        "bdp_day", "sources", *[n for _, n in stages], ratio("clicks", "exposures").alias("click_rate")
    )


def daily_funnel_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sessions at each stage per arrival day, with click and registration rates."""
    log = read_release_log(spark, tables)
    days = log.select("bdp_day").distinct()
    counts = funnel_counts(log, ["bdp_day"], FUNNEL_COLUMNS)
    names = [n for _, n in FUNNEL_COLUMNS]
    out = days.join(counts, "bdp_day", "left").select(
        "bdp_day", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
    return out.select(
        "*",
        ratio("clicks", "exposures").alias("click_rate"),
        ratio("registrations", "clicks").alias("register_rate"),
    )


def non_target_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of non-target sessions among non-target plus target per day and source."""
    log = read_release_log(spark, tables)
    counts = funnel_counts(log, ["bdp_day", "sources"], [("00", "non_target"), ("01", "target")])
    return counts.select(
        "bdp_day",
        "sources",
        "non_target",
        "target",
        ratio(F.col("non_target"), F.col("non_target") + F.col("target")).alias("share"),
    )


def bid_to_exposure_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and channel, the bidding sessions and how many of them were ever exposed."""
    log = read_release_log(spark, tables)
    bids = (
        log.where(status_is("02"))
        .select("bdp_day", clean_channel("channels").alias("channel"), "release_session")
        .distinct()
    )
    exposed = log.where(status_is("03")).select("release_session").distinct()
    flagged = bids.join(exposed.withColumn("won", F.lit(1)), "release_session", "left")
    return (
        flagged.groupBy("bdp_day", "channel")
        .agg(F.count(F.lit(1)).alias("bids"), F.count("won").alias("won"))
        .select("bdp_day", "channel", "bids", "won", ratio("won", "bids").alias("win_rate"))
    )


def hourly_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct sessions per UTC event hour and valid stage code."""
    log = read_release_log(spark, tables)
    return (
        log.where(valid_status() & F.col("ct").isNotNull())
        .select(event_hour("ct").alias("event_hour"), "release_status", "release_session")
        .groupBy("event_hour", "release_status")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("release_session").alias("sessions"))
    )


def device_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices, sessions and rows per day and device class."""
    log = read_release_log(spark, tables)
    return log.groupBy("bdp_day", "device_type").agg(
        F.countDistinct("device_num").alias("devices"),
        F.countDistinct("release_session").alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
    )


def channel_name_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw channel spelling with its clean name and row count."""
    log = read_release_log(spark, tables)
    return (
        log.where(F.col("channels").isNotNull())
        .groupBy(F.col("channels").alias("raw_channel"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_channel", clean_channel("raw_channel").alias("channel"), "rows")
    )


def top_channels_by_registrations(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` channels with most registered sessions per day."""
    log = read_release_log(spark, tables)
    regs = (
        log.where(status_is("06") & F.col("channels").isNotNull())
        .select("bdp_day", clean_channel("channels").alias("channel"), "release_session")
        .distinct()
        .groupBy("bdp_day", "channel")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    top = top_k_per_group(
        regs, ["bdp_day"], [F.col("registrations").desc(), F.col("channel").asc()], k, ["channel"]
    )
    return top.select("bdp_day", "rank", "channel", "registrations")




# Result SQL (DuckDB dialect, over views named after the tables) stating
# what each report returns; the tests compare the jobs above with it.
_CLEAN_CHANNEL_SQL = r"lower(regexp_replace(channels, '^\s+|\s+$', '', 'g'))"
_VALID_CODES_SQL = "('00','01','02','03','04','05','06')"

DAILY_STAGE_COUNTS_SQL = """
SELECT bdp_day, release_status, count(*) AS rows,
       count(DISTINCT release_session) AS sessions, count(DISTINCT device_num) AS devices
FROM release_log GROUP BY bdp_day, release_status
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH k AS (
  SELECT DISTINCT bdp_day, {_CLEAN_CHANNEL_SQL} AS channel, release_status, release_session
  FROM release_log WHERE release_status IN ('01','02','03','04','05','06'))
SELECT bdp_day, channel,
  count(*) FILTER (WHERE release_status = '01') AS targets,
  count(*) FILTER (WHERE release_status = '02') AS bids,
  count(*) FILTER (WHERE release_status = '03') AS exposures,
  count(*) FILTER (WHERE release_status = '04') AS clicks,
  count(*) FILTER (WHERE release_status = '05') AS arrivals,
  count(*) FILTER (WHERE release_status = '06') AS registrations,
  CASE WHEN count(*) FILTER (WHERE release_status = '03') <> 0
       THEN CAST(count(*) FILTER (WHERE release_status = '04') AS DOUBLE)
            / count(*) FILTER (WHERE release_status = '03') END AS click_rate
FROM k GROUP BY bdp_day, channel
"""

_WEEKLY_FIGURES = ("targets", "bids", "exposures", "clicks", "arrivals", "registrations", "click_rate")
_WEEKLY_CHANGES = ", ".join(f"CAST(a.{f} AS DOUBLE) / nullif(b.{f}, 0) - 1 AS {f}_change" for f in _WEEKLY_FIGURES)

CHANNEL_FUNNEL_WEEKLY_SQL = f"""
WITH k AS (
  SELECT DISTINCT CAST(date_trunc('week', TRY_CAST(bdp_day AS DATE)) AS DATE) AS week,
    {_CLEAN_CHANNEL_SQL} AS channel, release_status, release_session
  FROM release_log
  WHERE release_status IN ('01','02','03','04','05','06') AND TRY_CAST(bdp_day AS DATE) IS NOT NULL
    AND regexp_full_match(bdp_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
c AS (
  SELECT week, channel,
    count(*) FILTER (WHERE release_status = '01') AS targets,
    count(*) FILTER (WHERE release_status = '02') AS bids,
    count(*) FILTER (WHERE release_status = '03') AS exposures,
    count(*) FILTER (WHERE release_status = '04') AS clicks,
    count(*) FILTER (WHERE release_status = '05') AS arrivals,
    count(*) FILTER (WHERE release_status = '06') AS registrations
  FROM k GROUP BY week, channel),
w AS (SELECT *, CAST(clicks AS DOUBLE) / nullif(exposures, 0) AS click_rate FROM c)
SELECT CAST(a.week AS VARCHAR) AS week_start, a.channel, a.targets, a.bids, a.exposures, a.clicks, a.arrivals,
  a.registrations, a.click_rate, {_WEEKLY_CHANGES}
FROM w a LEFT JOIN w b ON a.channel IS NOT DISTINCT FROM b.channel AND b.week = a.week - 7
"""

HOURLY_CLICK_RATE_BY_CHANNEL_SQL = f"""
WITH e AS (
  SELECT DISTINCT {_CLEAN_CHANNEL_SQL} AS channel,
    CAST(((ct % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour, release_session
  FROM release_log WHERE release_status = '03' AND ct IS NOT NULL),
c AS (SELECT DISTINCT release_session FROM release_log WHERE release_status = '04')
SELECT channel, hour, count(*) AS exposures, count(c.release_session) AS clicks,
  CAST(count(c.release_session) AS DOUBLE) / count(*) AS click_rate
FROM e LEFT JOIN c ON e.release_session = c.release_session GROUP BY channel, hour
"""

FUNNEL_BY_SOURCE_SQL = """
WITH k AS (
  SELECT DISTINCT bdp_day, sources, release_status, release_session
  FROM release_log WHERE release_status IN ('01','02','03','04','05','06'))
SELECT bdp_day, sources,
  count(*) FILTER (WHERE release_status = '01') AS targets,
  count(*) FILTER (WHERE release_status = '02') AS bids,
  count(*) FILTER (WHERE release_status = '03') AS exposures,
  count(*) FILTER (WHERE release_status = '04') AS clicks,
  count(*) FILTER (WHERE release_status = '05') AS arrivals,
  count(*) FILTER (WHERE release_status = '06') AS registrations,
  CASE WHEN count(*) FILTER (WHERE release_status = '03') <> 0
       THEN CAST(count(*) FILTER (WHERE release_status = '04') AS DOUBLE)
            / count(*) FILTER (WHERE release_status = '03') END AS click_rate
FROM k GROUP BY bdp_day, sources
"""

DAILY_FUNNEL_SUMMARY_SQL = f"""
WITH days AS (SELECT DISTINCT bdp_day FROM release_log),
k AS (SELECT DISTINCT bdp_day, release_status, release_session FROM release_log
      WHERE release_status IN {_VALID_CODES_SQL}),
c AS (
  SELECT d.bdp_day,
    count(k.release_session) FILTER (WHERE k.release_status = '00') AS non_targets,
    count(k.release_session) FILTER (WHERE k.release_status = '01') AS targets,
    count(k.release_session) FILTER (WHERE k.release_status = '02') AS bids,
    count(k.release_session) FILTER (WHERE k.release_status = '03') AS exposures,
    count(k.release_session) FILTER (WHERE k.release_status = '04') AS clicks,
    count(k.release_session) FILTER (WHERE k.release_status = '05') AS arrivals,
    count(k.release_session) FILTER (WHERE k.release_status = '06') AS registrations
  FROM days d LEFT JOIN k ON k.bdp_day = d.bdp_day GROUP BY d.bdp_day)
SELECT *, CASE WHEN exposures <> 0 THEN CAST(clicks AS DOUBLE) / exposures END AS click_rate,
          CASE WHEN clicks <> 0 THEN CAST(registrations AS DOUBLE) / clicks END AS register_rate
FROM c
"""

NON_TARGET_SHARE_SQL = """
WITH k AS (SELECT DISTINCT bdp_day, sources, release_status, release_session FROM release_log
           WHERE release_status IN ('00', '01')),
c AS (SELECT bdp_day, sources,
        count(*) FILTER (WHERE release_status = '00') AS non_target,
        count(*) FILTER (WHERE release_status = '01') AS target
      FROM k GROUP BY bdp_day, sources)
SELECT *, CASE WHEN non_target + target <> 0 THEN CAST(non_target AS DOUBLE) / (non_target + target) END AS share
FROM c
"""

BID_TO_EXPOSURE_RATE_SQL = f"""
WITH b AS (SELECT DISTINCT bdp_day, {_CLEAN_CHANNEL_SQL} AS channel, release_session
           FROM release_log WHERE release_status = '02'),
e AS (SELECT DISTINCT release_session FROM release_log WHERE release_status = '03'),
c AS (SELECT b.bdp_day, b.channel, count(*) AS bids, count(e.release_session) AS won
      FROM b LEFT JOIN e ON b.release_session = e.release_session GROUP BY b.bdp_day, b.channel)
SELECT *, CASE WHEN bids <> 0 THEN CAST(won AS DOUBLE) / bids END AS win_rate FROM c
"""

_CT_DAY_SQL = "CAST(DATE '1970-01-01' + CAST(floor(ct / 86400000.0) AS INTEGER) AS VARCHAR)"
_EVENT_HOUR_SQL = (
    f"{_CT_DAY_SQL} || ' ' || "
    "lpad(CAST(CAST(floor((((ct % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0')"
)

HOURLY_STAGE_COUNTS_SQL = f"""
SELECT {_EVENT_HOUR_SQL} AS event_hour, release_status, count(*) AS rows,
       count(DISTINCT release_session) AS sessions
FROM release_log WHERE release_status IN {_VALID_CODES_SQL} AND ct IS NOT NULL
GROUP BY 1, 2
"""

DEVICE_TYPE_MIX_SQL = """
SELECT bdp_day, device_type, count(DISTINCT device_num) AS devices,
       count(DISTINCT release_session) AS sessions, count(*) AS rows
FROM release_log GROUP BY bdp_day, device_type
"""

CHANNEL_NAME_CLEANUP_SQL = f"""
SELECT channels AS raw_channel, {_CLEAN_CHANNEL_SQL} AS channel, count(*) AS rows
FROM release_log WHERE channels IS NOT NULL GROUP BY channels
"""

TOP_CHANNELS_BY_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT bdp_day, {_CLEAN_CHANNEL_SQL} AS channel, count(DISTINCT release_session) AS registrations
           FROM release_log WHERE release_status = '06' AND channels IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY bdp_day ORDER BY registrations DESC, channel ASC) AS INTEGER)
              AS rank FROM r)
SELECT bdp_day, rank, channel, registrations FROM n WHERE rank <= 5
"""
