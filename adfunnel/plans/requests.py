"""Reload requests: day normalisation, range checks, expansion and de-duplication.

All of it is per-row column arithmetic over the request table; expansion is an
``explode`` of a generated day sequence, so a request queue of any length is
handled by the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.days import (
    COMPACT,
    ISO,
    RANGE_OK,
    compare_days,
    normalize_day,
    range_days,
    range_status,
    shift_day,
)
from adfunnel.schema import SUBJECTS
from adfunnel.sources.tables import read_load_request


def clean_subject(subject: Column | str = "subject") -> Column:
    c = F.col(subject) if isinstance(subject, str) else subject
    return F.lower(F.trim(c))


def normalize_requests(requests: DataFrame, pattern: str = ISO) -> DataFrame:
    return requests.select(
        "request_id",
        normalize_day("begin_day", pattern).alias("begin_norm"),
        normalize_day("end_day", pattern).alias("end_norm"),
    )


def normalize_request_days(spark: SparkSession, tables: str, pattern: str = ISO) -> DataFrame:
    """Begin and end day of each request reprinted in ``pattern``; NULL when unparseable."""
    return normalize_requests(read_load_request(spark, tables), pattern)


def shift_request_days(spark: SparkSession, tables: str, n: int = 1, pattern: str = COMPACT) -> DataFrame:
    """Each request's begin day moved by ``n`` calendar days, printed in ``pattern``."""
    return read_load_request(spark, tables).select("request_id", shift_day("begin_day", n, pattern).alias("shifted"))


def compare_request_days(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each request's begin day is strictly after its end day (strict calendar days)."""
    return read_load_request(spark, tables).select(
        "request_id", compare_days("begin_day", "end_day").alias("begin_after_end")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", range_status("begin_day", "end_day").alias("range_status"))


def validate_load_requests(spark: SparkSession, tables: str) -> DataFrame:
    """``ok``, ``reversed`` or ``unparseable`` for each request's day range."""
    return validate_requests(read_load_request(spark, tables))


def expand_requests(requests: DataFrame, include_end: bool = False) -> DataFrame:
    days = range_days("begin_day", "end_day", include_end)
    return requests.select("request_id", F.explode(days).alias("day")).select(
        "request_id", F.col("day").cast("string").alias("bdp_day")
    )


def expand_load_requests(spark: SparkSession, tables: str, include_end: bool = False) -> DataFrame:
    """One row per usable request and day it reloads."""
    return expand_requests(read_load_request(spark, tables), include_end)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (subject, begin, end) after normalisation, keeping the earliest request."""
    keyed = requests.select(
        "request_id",
        clean_subject("subject").alias("subject"),
        normalize_day("begin_day").alias("begin_norm"),
        normalize_day("end_day").alias("end_norm"),
        "requested_at",
    )
    earliest = F.min(F.struct("requested_at", "request_id"))
    return (
        keyed.groupBy("subject", "begin_norm", "end_norm")
        .agg(earliest.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("first.request_id").alias("request_id"),
            "subject",
            "begin_norm",
            "end_norm",
            F.col("first.requested_at").alias("requested_at"),
            "copies",
        )
    )


def dedupe_load_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse resubmitted requests: one row per distinct subject and normalised range."""
    return dedupe_requests(read_load_request(spark, tables))


def subject_stage_map() -> Column:
    """Accepted subject names and their stage codes."""
    return F.create_map(*[x for s in SUBJECTS.values() for x in (F.lit(s.name), F.lit(s.stage))])


def request_verdicts(requests: DataFrame) -> DataFrame:
    """Each request with its cleaned subject, stage code and rejection reason (NULL when accepted)."""
    subject = clean_subject("subject")
    status = range_status("begin_day", "end_day")
    stage = F.try_element_at(subject_stage_map(), subject)
    reason = (
        F.when(stage.isNull(), F.lit("unknown_subject"))
        .when(status != RANGE_OK, status)
    )
    return requests.select(
        "request_id",
        subject.alias("subject"),
        stage.alias("stage"),
        "begin_day",
        "end_day",
        "requested_at",
        reason.alias("reason"),
    )


def accepted_request_days(requests: DataFrame) -> DataFrame:
    """(request_id, subject, stage, bdp_day) for every accepted request and range day."""
    v = request_verdicts(requests).where(F.col("reason").isNull())
    exploded = v.select("request_id", "subject", "stage", F.explode(range_days("begin_day", "end_day")).alias("d"))
    return exploded.select("request_id", "subject", "stage", F.col("d").cast("string").alias("bdp_day"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    return request_verdicts(requests).where(F.col("reason").isNotNull())




# Result SQL (DuckDB dialect) stating what each request job returns.
def _day_fields_sql(c: str) -> tuple[str, str, str, str]:
    y, m, d = (f"TRY_CAST(substr({c}, {s}, {n}) AS INTEGER)" for s, n in ((1, 4), (6, 2), (9, 2)))
    ok = f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {y} >= 1 AND {m} BETWEEN 1 AND 12 " \
         f"AND {d} BETWEEN 1 AND 31)"
    return ok, y, m, d


def _lenient_day_sql(c: str) -> str:
    ok, y, m, d = _day_fields_sql(c)
    first = f"make_date({y}, {m}, 1)"
    return f"(CASE WHEN {ok} THEN least({first} + ({d} - 1), CAST(last_day({first}) AS DATE)) END)"


def _strict_day_sql(c: str) -> str:
    _, _, _, d = _day_fields_sql(c)
    lenient = _lenient_day_sql(c)
    return f"(CASE WHEN day({lenient}) = {d} THEN {lenient} END)"


_B, _E = _lenient_day_sql("begin_day"), _lenient_day_sql("end_day")

NORMALIZE_REQUEST_DAYS_SQL = f"""
SELECT request_id, CAST({_B} AS VARCHAR) AS begin_norm, CAST({_E} AS VARCHAR) AS end_norm FROM load_request
"""

SHIFT_REQUEST_DAYS_SQL = f"""
SELECT request_id, strftime({_strict_day_sql("begin_day")} + 1, '%Y%m%d') AS shifted FROM load_request
"""

COMPARE_REQUEST_DAYS_SQL = f"""
SELECT request_id, {_strict_day_sql("begin_day")} > {_strict_day_sql("end_day")} AS begin_after_end
FROM load_request
"""

VALIDATE_LOAD_REQUESTS_SQL = f"""
SELECT request_id,
  CASE WHEN {_B} IS NULL OR {_E} IS NULL THEN 'unparseable'
       WHEN {_B} > {_E} THEN 'reversed' ELSE 'ok' END AS range_status
FROM load_request
"""

EXPAND_LOAD_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, {_B} AS b, {_E} AS e FROM load_request),
u AS (SELECT request_id, b, CASE WHEN b = e THEN b ELSE CAST(e - 1 AS DATE) END AS last FROM r WHERE b <= e)
SELECT request_id, CAST(CAST(unnest(generate_series(b, last, INTERVAL 1 DAY)) AS DATE) AS VARCHAR) AS bdp_day
FROM u
"""

DEDUPE_LOAD_REQUESTS_SQL = f"""
WITH k AS (SELECT request_id, lower(trim(subject)) AS subject, CAST({_B} AS VARCHAR) AS begin_norm,
                  CAST({_E} AS VARCHAR) AS end_norm, requested_at FROM load_request)
SELECT first(request_id ORDER BY requested_at, request_id) AS request_id, subject, begin_norm, end_norm,
       first(requested_at ORDER BY requested_at, request_id) AS requested_at, count(*) AS copies
FROM k GROUP BY subject, begin_norm, end_norm
"""
