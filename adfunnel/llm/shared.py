"""Helpers that several of the training-data operators use."""

from __future__ import annotations

import ctypes
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators.components import require_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` for each table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on this machine alone may leave that setting out; it then gets a
    temporary folder.
    """
    context = spark.sparkContext
    configured = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="adfunnel-"))
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


#: Settings for a step that is written out: its shuffle files go when it ends, and Python workers get less at once.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
ROW_GROUP = 32 << 20  # bytes that a writing task holds back


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not the whole
    job, and it gives the planner the true size, so that only a table that is
    really small gets broadcast. Nothing reads the shuffle files again, so they go at once.
    The columns ``partition_by`` become folders, and come last.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    before = {setting: spark.conf.get(setting) for setting in STEP_SETTINGS}
    try:
        for setting, value in STEP_SETTINGS.items():
            spark.conf.set(setting, value)
        df.write.option("parquet.block.size", ROW_GROUP).partitionBy(*partition_by).parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def frugal(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over the batches of a partition, which afterwards gives unused memory back to the system.

    Spark keeps Python workers for later tasks, and what they hold would add up on an executor.
    """

    @functools.wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        release_memory()

    return run


def byte_groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` with about ``size`` bytes together; a longer text stands alone."""
    if len(texts):
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
        yield from zip([0, *cuts], [*cuts, len(texts)], strict=True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _tells_places(df: DataFrame) -> bool:
    """Whether Spark can tell where in its files each row is; not so after a join or for rows from memory."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def numbered(df: DataFrame, from_files: bool = False) -> tuple[DataFrame, str]:
    """``df`` with a number of its own for each row, and the name of that column, for tables whose keys can be null or repeat.

    With ``from_files`` the rows are those of Parquet files, of which some may be left out but none repeated.
    They are then numbered by their places in the files, which stay the same with each read. Other rows are
    stored, since numbers given anew by a later read could differ.
    """
    row = unused_name(df, "_row")
    if not (from_files and _tells_places(df)):
        return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row
    file = unused_name(df, "_file")
    paths = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), f"{row} long, {file} string")
    placed = df.withColumns({file: F.col("_metadata.file_path"), "_place" + row: F.col("_metadata.row_index")})
    number = F.shiftleft(F.col(row), 33) + F.col("_place" + row)
    # Spark can't tell how short a list from the driver is, and would shuffle all rows to join it.
    return placed.join(F.broadcast(files), file).withColumn(row, number).select(*df.columns, row), row


#: Longs that may be broadcast, some tens of megabytes as a hash table.
BROADCAST_KEYS = 2_000_000


def with_keys(df: DataFrame, keys: DataFrame, key: str, there: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, or those where it isn't.

    Up to ``BROADCAST_KEYS`` keys are broadcast, so that wide rows without a partner are
    dropped before any shuffle; beyond that it is a shuffled join.
    """
    keys = keys.select(key).distinct()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, key, "left_semi" if there else "left_anti")
