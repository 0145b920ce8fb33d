"""Schema-first readers.

Tables live under one root folder as ``<root>/<name>.parquet``; each may be a
single Parquet file or a folder partitioned by ``bdp_day``. Reads always pass
the declared schema, so ``bdp_day`` stays a string (a partition column would
otherwise be inferred as a date) and no file is sampled for inference.
Restricting to days is a filter on ``bdp_day``: Catalyst turns it into
partition pruning for a partitioned folder and into a pushed Parquet filter for
a flat file. Jobs that read only the log also take it as a :class:`CatalogTable`,
whose partitions the catalog prunes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schema import (
    CUSTOMER_SCHEMA,
    DAY_COL,
    FUNNEL_STAGE_SCHEMA,
    LOAD_REQUEST_SCHEMA,
    LOG_SCHEMA,
)


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session catalog, by name, instead of a path."""

    name: str


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet file or a day-partitioned Parquet folder with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def _restrict_days(df: DataFrame, days: Iterable[str] | None, day_col: str = DAY_COL) -> DataFrame:
    if days is None:
        return df
    days = sorted({d for d in days if d is not None})
    return df.where(F.col(day_col).isin(days))


def read_release_log(spark: SparkSession, root: str | CatalogTable, days: Iterable[str] | None = None) -> DataFrame:
    """The raw session log, optionally only the given arrival days, from a folder of tables or by catalog name."""
    if isinstance(root, CatalogTable):
        return read_named_table(spark, root.name, LOG_SCHEMA.names, days)
    return _restrict_days(read_table(spark, table_path(root, "release_log"), LOG_SCHEMA), days)


def read_customer_store(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    return _restrict_days(read_table(spark, table_path(root, "customer_store"), CUSTOMER_SCHEMA), days)


def read_funnel_stage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "funnel_stage"), FUNNEL_STAGE_SCHEMA)


def read_load_request(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "load_request"), LOAD_REQUEST_SCHEMA)


def read_named_table(spark: SparkSession, name: str, columns: Iterable[str] | None = None,
                     days: Iterable[str] | None = None, day_col: str = DAY_COL) -> DataFrame:
    """A catalog table by name, optionally projected and restricted to days (pruned by the catalog)."""
    df = spark.table(name)
    if columns is not None:
        df = df.select(*columns)
    return _restrict_days(df, days, day_col)
