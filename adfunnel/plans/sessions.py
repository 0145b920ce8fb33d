"""Per-session views of the funnel: depth, path, transitions, timings and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.operators.stages import status_in, status_is, valid_status
from adfunnel.schema import LOG_COLUMNS, STAGE_CODES
from adfunnel.sources.tables import read_release_log


def session_events(log: DataFrame) -> DataFrame:
    """Distinct (session, code, ct) with a valid code and a time; repeats count once."""
    return (
        log.where(valid_status() & F.col("ct").isNotNull())
        .select("release_session", "release_status", "ct")
        .distinct()
    )


def session_funnel_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Deepest valid stage, number of distinct valid stages and rows of every session."""
    log = read_release_log(spark, tables)
    valid = F.when(valid_status(), F.col("release_status"))
    return log.groupBy("release_session").agg(
        F.max(valid).alias("max_stage"),
        F.countDistinct(valid).cast("int").alias("stage_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def session_stage_path(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's stage codes ordered by event time (ties by code)."""
    events = session_events(read_release_log(spark, tables))
    ordered = F.array_sort(F.collect_list(F.struct("ct", "release_status")))
    return (
        events.groupBy("release_session")
        .agg(ordered.alias("__ev"), F.min("ct").alias("first_ct"), F.max("ct").alias("last_ct"))
        .select(
            "release_session",
            F.transform("__ev", lambda e: e["release_status"]).alias("path"),
            F.size("__ev").cast("int").alias("events"),
            "first_ct",
            "last_ct",
        )
    )


def stage_transition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often one stage directly follows another inside a session, by event time."""
    events = session_events(read_release_log(spark, tables))
    w = Window.partitionBy("release_session").orderBy("ct", "release_status")
    pairs = events.select(
        "release_session",
        F.col("release_status").alias("from_stage"),
        F.lead("release_status").over(w).alias("to_stage"),
    ).where(F.col("to_stage").isNotNull())
    return pairs.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("release_session").alias("sessions")
    )


def first_times(log: DataFrame, first_code: str, second_code: str) -> DataFrame:
    """Smallest ct of two stage codes per session, for sessions having both."""
    return (
        log.where(status_in([first_code, second_code]) & F.col("ct").isNotNull())
        .groupBy("release_session")
        .agg(
            F.min(F.when(status_is(first_code), F.col("ct"))).alias("first_a"),
            F.min(F.when(status_is(second_code), F.col("ct"))).alias("first_b"),
        )
        .where(F.col("first_a").isNotNull() & F.col("first_b").isNotNull())
    )


def time_to_click(spark: SparkSession, tables: str) -> DataFrame:
    """Milliseconds from a session's first exposure to its first click."""
    t = first_times(read_release_log(spark, tables), "03", "04")
    return t.select(
        "release_session",
        F.col("first_a").alias("first_exposure_ct"),
        F.col("first_b").alias("first_click_ct"),
        (F.col("first_b") - F.col("first_a")).alias("ms_to_click"),
    )


def time_to_register(spark: SparkSession, tables: str) -> DataFrame:
    """Milliseconds from a session's first click to its registration."""
    t = first_times(read_release_log(spark, tables), "04", "06")
    return t.select(
        "release_session",
        F.col("first_a").alias("first_click_ct"),
        F.col("first_b").alias("first_register_ct"),
        (F.col("first_b") - F.col("first_a")).alias("ms_to_register"),
    )


def session_time_span(spark: SparkSession, tables: str) -> DataFrame:
    """First and last event time and the number of arrival days of every session."""
    log = read_release_log(spark, tables)
    return (
        log.groupBy("release_session")
        .agg(
            F.min("ct").alias("first_ct"),
            F.max("ct").alias("last_ct"),
            F.countDistinct("bdp_day").cast("int").alias("days"),
        )
        .select("release_session", "first_ct", "last_ct", (F.col("last_ct") - F.col("first_ct")).alias("span_ms"),
                "days")
    )


def missing_stage_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions that reached a stage without every stage from target customer up to it."""
    log = read_release_log(spark, tables)
    later = list(STAGE_CODES[1:])
    codes = log.where(status_in(later)).groupBy("release_session").agg(
        F.collect_set("release_status").alias("codes"), F.max("release_status").alias("max_stage")
    )
    ladder = F.array(*[F.lit(c) for c in later])
    missing = F.filter(ladder, lambda c: (c < F.col("max_stage")) & ~F.array_contains(F.col("codes"), c))
    return (
        codes.where(F.col("max_stage") > F.lit("01"))
        .select("release_session", "max_stage", F.array_sort(missing).alias("missing"))
        .where(F.size("missing") > 0)
    )


def orphan_stage_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Later-stage rows of sessions that never had a target-customer row."""
    log = read_release_log(spark, tables)
    targeted = log.where(status_is("01")).select("release_session").distinct()
    later = log.where(status_in(["02", "03", "04", "05", "06"]))
    return later.join(targeted, "release_session", "left_anti").select(*LOG_COLUMNS)


def sample_sessions(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows of a pseudo-random set of whole sessions.

    Each session is kept when a seeded 64-bit hash of its id, scaled to
    [0, 1), is below ``fraction``: the choice depends only on the id and the
    seed, is independent across sessions, and needs no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = float(2**53)
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("release_session")), F.lit(2**53)).cast("double") / scale
    return log.where(u < F.lit(fraction))


def session_sample(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable random sample of whole delivery sessions, every row of each kept."""
    return sample_sessions(read_release_log(spark, tables), fraction, seed).select(*LOG_COLUMNS)


# Result SQL (DuckDB dialect) stating what each session job returns.
_VALID_CODES_SQL = "('00','01','02','03','04','05','06')"
_EVENTS_SQL = f"""SELECT DISTINCT release_session, release_status, ct FROM release_log
  WHERE release_status IN {_VALID_CODES_SQL} AND ct IS NOT NULL"""

SESSION_FUNNEL_DEPTH_SQL = f"""
SELECT release_session,
  max(release_status) FILTER (WHERE release_status IN {_VALID_CODES_SQL}) AS max_stage,
  CAST(count(DISTINCT release_status) FILTER (WHERE release_status IN {_VALID_CODES_SQL}) AS INTEGER)
    AS stage_count,
  count(*) AS rows
FROM release_log GROUP BY release_session
"""

SESSION_STAGE_PATH_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT release_session, list(release_status ORDER BY ct, release_status) AS path,
       CAST(count(*) AS INTEGER) AS events, min(ct) AS first_ct, max(ct) AS last_ct
FROM e GROUP BY release_session
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
p AS (SELECT release_session, release_status AS from_stage,
        lead(release_status) OVER (PARTITION BY release_session ORDER BY ct, release_status) AS to_stage FROM e)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT release_session) AS sessions
FROM p WHERE to_stage IS NOT NULL GROUP BY 1, 2
"""

TIME_TO_CLICK_SQL = """
WITH t AS (SELECT release_session,
    min(ct) FILTER (WHERE release_status = '03') AS first_exposure_ct,
    min(ct) FILTER (WHERE release_status = '04') AS first_click_ct
  FROM release_log WHERE ct IS NOT NULL GROUP BY release_session)
SELECT release_session, first_exposure_ct, first_click_ct, first_click_ct - first_exposure_ct AS ms_to_click
FROM t WHERE first_exposure_ct IS NOT NULL AND first_click_ct IS NOT NULL
"""

TIME_TO_REGISTER_SQL = """
WITH t AS (SELECT release_session,
    min(ct) FILTER (WHERE release_status = '04') AS first_click_ct,
    min(ct) FILTER (WHERE release_status = '06') AS first_register_ct
  FROM release_log WHERE ct IS NOT NULL GROUP BY release_session)
SELECT release_session, first_click_ct, first_register_ct, first_register_ct - first_click_ct AS ms_to_register
FROM t WHERE first_click_ct IS NOT NULL AND first_register_ct IS NOT NULL
"""

SESSION_TIME_SPAN_SQL = """
SELECT release_session, min(ct) AS first_ct, max(ct) AS last_ct, max(ct) - min(ct) AS span_ms,
       CAST(count(DISTINCT bdp_day) AS INTEGER) AS days
FROM release_log GROUP BY release_session
"""

MISSING_STAGE_SESSIONS_SQL = """
WITH s AS (SELECT release_session, list(DISTINCT release_status) AS codes, max(release_status) AS max_stage
           FROM release_log WHERE release_status IN ('01','02','03','04','05','06') GROUP BY release_session),
m AS (SELECT release_session, max_stage,
        list_filter(['01','02','03','04','05'], lambda c: c < max_stage AND NOT list_contains(codes, c)) AS missing
      FROM s WHERE max_stage > '01')
SELECT * FROM m WHERE len(missing) > 0
"""

ORPHAN_STAGE_ROWS_SQL = """
SELECT * FROM release_log l
WHERE release_status IN ('02','03','04','05','06')
  AND NOT EXISTS (SELECT 1 FROM release_log t WHERE t.release_status = '01'
                  AND t.release_session = l.release_session)
"""
