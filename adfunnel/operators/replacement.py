"""Replace partitions of a Parquet folder that the new rows were read from.

Spark deletes a partition before it moves the new files in, so a stop between the two
loses rows for good if they are derived from the deleted ones. Here the new partitions are
first written whole to a ``_replacing-`` folder inside the table, which plain Spark reads
ignore. Its ``_SUCCESS`` file, the last thing that Spark writes, publishes them in one
step. Only then are they put in place. From that step on nothing can be lost:
``read_whole`` takes published partitions from the staged folder until they are in place,
and the next writer first finishes what a stopped one left.

One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.sources.tables import read_table

STAGED = "_replacing-"
PUBLISHED, IN_PLACE = "_SUCCESS", "_IN_PLACE"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its constructor of paths."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), new_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, new_path = _file_system(spark, path)
    return fs.exists(new_path(path))


def staged_folders(spark: SparkSession, path: str) -> list[str]:
    """All staged folders in the table, also those of replacements that were never published or are in place."""
    if not folder_exists(spark, path):
        return []
    fs, new_path = _file_system(spark, path)
    folders = [entry.getPath() for entry in fs.listStatus(new_path(path))]
    return [folder.toString() for folder in folders if folder.getName().startswith(STAGED)]


def unfinished_replacement(spark: SparkSession, path: str) -> str | None:
    """The staged folder of a replacement that was published but is not fully in place."""
    fs, new_path = _file_system(spark, path)
    return next((folder for folder in staged_folders(spark, path) if fs.exists(new_path(folder, PUBLISHED))), None)


def by_partition(partition_col: str) -> Callable[[DataFrame], DataFrame]:
    """Bring each partition's rows together, but split a large partition over several tasks.

    Spark ignores the hint for that without adaptive execution, as in the batches of a stateful stream. Each
    task would then write a file for every partition, so there a plain repartition takes its place.
    """

    def arrange(df: DataFrame) -> DataFrame:
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", F.col(partition_col))
        return df.repartition(F.col(partition_col))

    return arrange


def put_in_place(spark: SparkSession, staged: str, path: str, schema: T.StructType, partition_col: str,
                 arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Overwrite the partitions of ``path`` that ``staged`` holds; doing it twice changes nothing.

    The staged files already have each partition's rows together, so they are copied as they are unless
    ``arrange`` has to bound the number of files.
    """
    rows = read_table(spark, staged, schema)
    (
        (arrange(rows) if arrange else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    fs, new_path = _file_system(spark, path)
    if not fs.rename(new_path(staged, PUBLISHED), new_path(staged, IN_PLACE)):
        raise RuntimeError(f"cannot mark {staged} as being in place")


def finish_replacement(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                       arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Complete what a stopped writer published. Call it before reading a table in order to change it."""
    staged = unfinished_replacement(spark, path)
    if staged is not None:
        put_in_place(spark, staged, path, schema, partition_col, arrange)


def replace_partitions(rows: DataFrame, path: str, partition_col: str,
                       arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions of ``path`` that ``rows`` has rows for; ``rows`` may read ``path``."""
    spark = rows.sparkSession
    staged = f"{path.rstrip('/')}/{STAGED}{uuid.uuid4().hex}"
    (
        (arrange or by_partition(partition_col))(rows)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(partition_col)
        .parquet(staged)
    )
    put_in_place(spark, staged, path, rows.schema, partition_col, arrange)
    fs, new_path = _file_system(spark, path)
    fs.delete(new_path(staged), True)


def read_whole(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """The table as of the last published replacement, also while that is being put in place."""
    stored = read_table(spark, path, schema)
    staged = unfinished_replacement(spark, path)
    if staged is None:
        return stored
    fresh = read_table(spark, staged, schema)
    replaced = fresh.select(F.col(partition_col).alias("__replaced")).distinct()
    others = stored.join(replaced, F.col(partition_col).eqNullSafe(F.col("__replaced")), "left_anti")
    return others.unionByName(fresh)
