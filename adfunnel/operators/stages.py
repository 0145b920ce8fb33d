"""Funnel stage predicates and labels.

Stage codes stay strings and match exactly: ``'4'``, ``' 04'`` or ``'07'`` are
not stages, and comparing with an integer would wrongly match ``'1'``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.sizing import broadcast_if_small
from adfunnel.schema import STAGE_CODES, STAGE_NAMES


def status_is(code: str, col: str = "release_status") -> Column:
    return F.col(col) == F.lit(code)


def status_in(codes: Iterable[str], col: str = "release_status") -> Column:
    return F.col(col).isin(list(codes))


def valid_status(col: str = "release_status") -> Column:
    return status_in(STAGE_CODES, col)


def filter_stage(df: DataFrame, code: str) -> DataFrame:
    return df.where(status_is(code))


def label_stages(log: DataFrame, funnel_stage: DataFrame, max_dictionary_rows: int = 10_000) -> DataFrame:
    """Attach stage_name and stage_rank from the stage dictionary; unknown codes get NULL.

    The dictionary is broadcast only after its row count is checked.
    """
    stages = funnel_stage.select(
        F.col("stage_code").alias("__code"), "stage_name", "stage_rank"
    )
    stages = broadcast_if_small(stages, max_dictionary_rows)
    return log.join(stages, log["release_status"] == stages["__code"], "left").drop("__code")


def decode_stage(col: str = "release_status") -> Column:
    """Stage name of a code from the built-in dictionary; NULL for unknown or malformed codes."""
    pairs = [x for code, name in STAGE_NAMES.items() for x in (F.lit(code), F.lit(name))]
    return F.try_element_at(F.create_map(*pairs), F.col(col))
