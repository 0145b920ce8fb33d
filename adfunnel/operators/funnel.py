"""Distinct-session counts per stage, the core of every funnel report.

Instead of one COUNT(DISTINCT) per stage (which Spark plans as an Expand that
multiplies the input once per stage), the log is reduced once to distinct
(keys, stage, session) rows, with map-side de-duplication before the shuffle,
and the stage columns are then plain conditional counts over that much
smaller set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.stages import status_in


def stage_sessions(log: DataFrame, keys: Sequence[Column | str], codes: Sequence[str]) -> DataFrame:
    """Distinct (keys, release_status, release_session) over rows of ``codes``."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return log.where(status_in(codes)).select(*key_cols, "release_status", "release_session").distinct()


def funnel_counts(
    log: DataFrame,
    keys: Sequence[Column | str],
    stages: Sequence[tuple[str, str]],
) -> DataFrame:
    """Per key, the number of distinct sessions with a row of each stage.

    ``stages`` pairs each stage code with its output column name.
    """
    codes = [c for c, _ in stages]
    per = stage_sessions(log, keys, codes)
    key_names = [k if isinstance(k, str) else per.columns[i] for i, k in enumerate(keys)]
    aggs = [F.count(F.when(F.col("release_status") == F.lit(c), F.lit(1))).alias(n) for c, n in stages]
    return per.groupBy(*key_names).agg(*aggs)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the divisor is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d)


def session_flags(log: DataFrame, codes: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per session with a boolean per stage: has the session any row of that code."""
    aggs = [F.max(F.col("release_status") == F.lit(c)).alias(n) for c, n in zip(codes, names)]
    return log.where(status_in(codes)).groupBy("release_session").agg(*aggs)
