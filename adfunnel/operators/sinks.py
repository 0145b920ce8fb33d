"""Day-partitioned Parquet sinks.

* Overwrite replaces only the ``bdp_day`` partitions present in the written
  rows (dynamic partition overwrite, set on the writer so it never depends on
  the session default, which would drop every other day). A rerun gives the
  same table; a day that receives no rows keeps its stored rows.
* Append adds files and never removes any.
* Columns are matched to an existing target by name and written in its order;
  a missing or extra column is an error and nothing is written.
* ``files_per_day`` bounds the data files of each written day: rows are
  hash-partitioned on (day, bucket) with ``files_per_day`` buckets per day, so
  each day reaches at most that many write tasks while a range of many days
  still spreads over many tasks, and repeated rows spread over the buckets.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from adfunnel.operators.replacement import finish_replacement, folder_exists, read_whole
from adfunnel.schema import DAY_COL
from adfunnel.sources.tables import CatalogTable, read_named_table

DEFAULT_FILES_PER_DAY = 4
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
WRITE_MODES = ("overwrite", "append")


def existing_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of the table stored at ``path``, or None when there is none yet."""
    if not folder_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no data in it
            return None
        raise


def align_to_target(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Select ``df``'s columns by name in the target's order; fail on any mismatch."""
    have, want = set(df.columns), set(target_columns)
    if have != want:
        missing = sorted(want - have)
        extra = sorted(have - want)
        raise ValueError(f"columns do not match the target: missing {missing}, unexpected {extra}")
    return df.select(*target_columns)


def bound_files(df: DataFrame, files_per_day: int = DEFAULT_FILES_PER_DAY, width: int | None = None,
                day_col: str = DAY_COL, distinct: bool = False, table_col: str | None = None) -> DataFrame:
    """Spread rows so that every day lands in at most ``files_per_day`` write tasks, for each table in ``table_col`` if given.

    The bucket hashes each row together with its scan position, so exact
    copies of one row (which may be a large share of a day) spread over all
    buckets instead of piling into one task. Behind a shuffle the position changes
    with the order of arrival, and a task run again after a lost executor would move
    rows between buckets; ``distinct`` rows therefore hash their content alone.
    """
    if files_per_day < 1:
        raise ValueError("files_per_day must be at least 1")
    position = [] if distinct else [F.monotonically_increasing_id()]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], *position), F.lit(files_per_day))
    keys = [F.col(c) for c in (table_col, day_col) if c]
    if width is None:
        return df.repartition(*keys, bucket)
    return df.repartition(width, *keys, bucket)


def watched(df: DataFrame, *columns: str) -> tuple[DataFrame, Callable[[], list[tuple]]]:
    """``df``, and a function that gives its distinct values of ``columns`` once it has been written.

    They are gathered while the rows pass, so a load needs no second scan to tell which days it wrote. Watch
    the rows last, right before the write: Spark drops the steps below an empty shuffle, watching included.
    """
    seen = Observation()
    found = F.to_json(F.collect_set(F.struct(*columns))).alias("found")
    return df.observe(seen, found), lambda: sorted(tuple(row.get(c) for c in columns) for row in json.loads(seen.get["found"]))


def write_tables(df: DataFrame, root: str, table_col: str, files_per_day: int = DEFAULT_FILES_PER_DAY,
                 day_col: str = DAY_COL) -> list[tuple[str, str]]:
    """Write rows of several day-partitioned tables in one pass, each row to the table that ``table_col`` names.

    The tables lie side by side, as ``<root>/<table_col>=<name>``, and only days that receive
    rows are replaced. All files have all columns of ``df``; read a table with its own schema.
    Returns the (table, day) pairs written.
    """
    rows, written = watched(bound_files(df, files_per_day, day_col=day_col, table_col=table_col), table_col, day_col)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(table_col, day_col)
        .parquet(root)
    )
    return written()


def write_days(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    files_per_day: int = DEFAULT_FILES_PER_DAY,
    target_columns: list[str] | None = None,
    day_col: str = DAY_COL,
    distinct: bool = False,
) -> list[str]:
    """Write ``df`` into a ``day_col``-partitioned Parquet table at ``path``; returns the days written.

    Set ``distinct`` for rows that don't repeat and come out of a shuffle (see ``bound_files``).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if target_columns is None:
        stored = existing_columns(df.sparkSession, path)
        target_columns = stored if stored is not None else list(df.columns)
    if day_col not in target_columns:
        raise ValueError(f"target has no partition column {day_col!r}")
    aligned = align_to_target(df, list(target_columns))
    finish_replacement(df.sparkSession, path, aligned.schema, day_col,
                       lambda staged: bound_files(staged, files_per_day, day_col=day_col))
    rows, written = watched(bound_files(aligned, files_per_day, day_col=day_col, distinct=distinct), day_col)
    (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
    return [day for (day,) in written()]


def read_days(spark: SparkSession, path: str, schema: T.StructType, days=None, day_col: str = DAY_COL) -> DataFrame:
    """Read a written table back, optionally only some days, with its declared schema."""
    df = read_whole(spark, path, schema, day_col).select(*[f.name for f in schema.fields])
    if days is not None:
        df = df.where(F.col(day_col).isin(sorted(set(days))))
    return df


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                     day_col: str = DAY_COL) -> None:
    """Create a day-partitioned Parquet catalog table whose overwrites replace only written days.

    The table carries ``partitionOverwriteMode=dynamic`` as a table option, so
    ``insertInto`` honours it whatever the session default is.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (`{day_col}`)"
        f" OPTIONS ('partitionOverwriteMode' = 'dynamic'){where}"
    )


def insert_days(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    files_per_day: int = DEFAULT_FILES_PER_DAY,
    day_col: str = DAY_COL,
) -> list[str]:
    """Insert into an existing day-partitioned catalog table, matching columns by name; returns the days written.

    ``insertInto`` is positional, so rows are first selected in the table's
    column order; a missing or extra column fails before anything is written.
    Only the days written are replaced, however the table was created: the session
    overwrites partitions dynamically for the length of the insert.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    target_columns = spark.table(name).columns
    aligned = align_to_target(df, target_columns)
    rows, written = watched(bound_files(aligned, files_per_day, day_col=day_col), day_col)
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=(mode == "overwrite"))
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    return [day for (day,) in written()]


def target_columns_of(spark: SparkSession, target: str | CatalogTable) -> list[str] | None:
    if isinstance(target, CatalogTable):
        return spark.table(target.name).columns if spark.catalog.tableExists(target.name) else None
    return existing_columns(spark, target)


def write_target(df: DataFrame, target: str | CatalogTable, mode: str = "overwrite",
                 files_per_day: int = DEFAULT_FILES_PER_DAY, target_columns: list[str] | None = None,
                 day_col: str = DAY_COL) -> list[str]:
    """Write day partitions to a path or to a catalog table (created on first use); returns the days written."""
    if isinstance(target, CatalogTable):
        spark = df.sparkSession
        if not spark.catalog.tableExists(target.name):
            ordered = df.select(*(target_columns or df.columns))
            create_day_table(spark, target.name, ordered.schema, day_col=day_col)
        return insert_days(df, target.name, mode, files_per_day, day_col)
    return write_days(df, target, mode, files_per_day, target_columns, day_col)


def read_target(spark: SparkSession, target: str | CatalogTable, schema: T.StructType, days=None,
                day_col: str = DAY_COL) -> DataFrame:
    if isinstance(target, CatalogTable):
        return read_named_table(spark, target.name, [f.name for f in schema.fields], days, day_col)
    return read_days(spark, target, schema, days, day_col)
