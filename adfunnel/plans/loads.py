"""Subject loads: one day, a day range, all four subjects at once, and the reload queue.

Each load filters the log by day and stage (both reach the Parquet scan),
projects the subject's columns, spreads the rows over at most
``files_per_day`` write tasks per day and replaces only the days that receive
rows. Because a day is replaced whole, rerunning a load after a failure gives
the same table as one clean run. Loads return the rows now stored for the days
they wrote, read back from the target.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.days import parse_day_strict
from adfunnel.functions.payload import payload_map
from adfunnel.operators.replacement import finish_replacement, replace_partitions
from adfunnel.operators.sinks import (
    DEFAULT_FILES_PER_DAY,
    bound_files,
    insert_days,
    read_days,
    read_target,
    target_columns_of,
    write_days,
    write_tables,
    write_target,
)
from adfunnel.operators.sizing import broadcast_if_small
from adfunnel.operators.stages import status_in
from adfunnel.operators.subjects import all_subject_rows, labelled_subject_rows, subject_rows
from adfunnel.plans.ranges import expand_range
from adfunnel.plans.requests import accepted_request_days, rejected_requests
from adfunnel.schema import DAY_COL, SUBJECTS, Subject
from adfunnel.sources.tables import CatalogTable, read_load_request, read_release_log

log = logging.getLogger(__name__)

ALL_COLUMNS = {column for subject in SUBJECTS.values() for column in subject.columns}


def _subject(subject: Subject | str) -> Subject:
    return SUBJECTS[subject] if isinstance(subject, str) else subject


def load_subject_days(
    spark: SparkSession,
    tables: str | CatalogTable,
    subject: Subject | str,
    days: list[str],
    target: str | CatalogTable,
    as_of=None,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Reload ``days`` of one subject into ``target``; days without rows stay as stored."""
    subject = _subject(subject)
    if not days:
        return spark.createDataFrame([], subject.schema)
    rows = subject_rows(read_release_log(spark, tables, days), subject, as_of)
    written = _replace_days(rows, subject, target, files_per_day)
    return read_target(spark, target, subject.schema, written)


def _replace_days(rows: DataFrame, subject: Subject, target: str | CatalogTable, files_per_day: int) -> list[str]:
    """Write a subject's rows over the days that they have; returns these days."""
    columns = _target_columns(rows.sparkSession, target, subject)
    days = write_target(rows, target, "overwrite", files_per_day, target_columns=columns)
    if not days:
        log.info("no %s rows; %s left unchanged", subject.name, target)
    return days


def _target_columns(spark: SparkSession, target: str | CatalogTable, subject: Subject) -> list[str]:
    """The target's columns; a path that was written together with other subjects may also hold theirs."""
    stored = target_columns_of(spark, target)
    if stored is None or not isinstance(target, CatalogTable) and set(subject.columns) < set(stored) <= ALL_COLUMNS:
        return list(subject.columns)
    return stored


def load_subject_day(spark, tables, subject, day, target, as_of=None, files_per_day=DEFAULT_FILES_PER_DAY):
    """The daily entry point: replace one day of one subject table."""
    return load_subject_days(spark, tables, subject, [day], target, as_of, files_per_day)


def backfill_subject(
    spark: SparkSession,
    tables: str | CatalogTable,
    subject: Subject | str,
    begin: str | None,
    end: str | None,
    target: str | CatalogTable,
    as_of=None,
    include_end: bool = False,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
    per_day: bool = False,
) -> DataFrame:
    """Reload a day range of one subject; the range is checked before any write.

    By default the whole range is one job. With ``per_day=True`` every day is
    its own job, so one failing day does not stop the others; the failures
    are raised together at the end, naming the days.
    """
    days = expand_range(spark, begin, end, include_end)
    if not per_day:
        return load_subject_days(spark, tables, subject, days, target, as_of, files_per_day)
    failed, written = {}, spark.createDataFrame([], _subject(subject).schema)
    for day in days:
        try:
            written = written.unionByName(load_subject_days(spark, tables, subject, [day], target, as_of,
                                                            files_per_day))
        except Exception as exc:
            log.error("loading %s for %s failed: %s", _subject(subject).name, day, exc)
            failed[day] = exc
    if failed:
        raise RuntimeError(f"days failed to load: {sorted(failed)}") from next(iter(failed.values()))
    return written


def append_subject_day(
    spark: SparkSession,
    tables: str | CatalogTable,
    subject: Subject | str,
    day: str,
    target: str | CatalogTable,
    as_of=None,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Append one day's subject rows to ``target`` without replacing any stored row."""
    subject = _subject(subject)
    rows = subject_rows(read_release_log(spark, tables, [day]), subject, as_of)
    write_target(rows, target, "append", files_per_day, target_columns=_target_columns(spark, target, subject))
    return read_target(spark, target, subject.schema)


def subject_paths(root: str) -> dict[str, str]:
    """Where ``split_subject_days`` puts each subject's table under ``root``."""
    return {name: f"{root.rstrip('/')}/subject={name}" for name in SUBJECTS}


def _split(spark: SparkSession, tables: str | CatalogTable, days: list[str], targets: str | dict[str, str | CatalogTable],
           as_of, files_per_day: int) -> dict[str, list[str]]:
    """Write ``days`` of all four subjects; returns the days written of each."""
    log_rows = read_release_log(spark, tables, days)
    if isinstance(targets, str):
        written = write_tables(all_subject_rows(log_rows, as_of), targets, "subject", files_per_day)
        return {name: [day for subject, day in written if subject == name] for name in SUBJECTS}
    return {
        name: _replace_days(subject_rows(log_rows, subject, as_of), subject, targets[name], files_per_day)
        for name, subject in SUBJECTS.items()
    }


def _stored_days(spark: SparkSession, targets: str | dict[str, str | CatalogTable], written: dict[str, list[str]]) -> list[DataFrame]:
    """What the targets hold for the days written, labelled, one frame for each subject that has any."""
    places = subject_paths(targets) if isinstance(targets, str) else targets
    return [
        read_target(spark, places[name], SUBJECTS[name].schema, days).select(F.lit(name).alias("subject"), "*")
        for name, days in written.items() if days
    ]


def split_subject_days(
    spark: SparkSession,
    tables: str | CatalogTable,
    days: list[str],
    targets: str | dict[str, str | CatalogTable],
    as_of=None,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Replace ``days`` of all four subject tables.

    With a folder as ``targets`` the four tables lie in it (see :func:`subject_paths`) and are
    written in one pass over the log. Tables at places of their own, or in the catalog,
    are written one after the other, each from the rows of its stage. Returns (subject, bdp_day, rows_written) for every
    subject and day that received rows, counted in the tables.
    """
    parts = _stored_days(spark, targets, _split(spark, tables, days, targets, as_of, files_per_day)) if days else []
    if not parts:
        return spark.createDataFrame([], "subject string, bdp_day string, rows_written bigint")
    counts = [part.groupBy("subject", DAY_COL).agg(F.count("*").alias("rows_written")) for part in parts]
    return reduce(DataFrame.unionByName, counts)


def split_subject_day(spark, tables, day, targets, as_of=None, files_per_day=DEFAULT_FILES_PER_DAY) -> DataFrame:
    """Split one day into the four subject tables; returns the labelled rows written."""
    parts = _stored_days(spark, targets, _split(spark, tables, [day], targets, as_of, files_per_day))
    if not parts:
        return labelled_subject_rows(read_release_log(spark, tables, [day])).limit(0)
    return reduce(DataFrame.unionByName, [part.select("subject", *_LABELLED_COLUMNS) for part in parts])


_LABELLED_COLUMNS = ("release_session", "release_status", "device_num", "device_type", "sources", "channels", "ct",
                     DAY_COL)


def backfill_all_subjects(
    spark: SparkSession,
    tables: str | CatalogTable,
    begin: str | None,
    end: str | None,
    targets: str | dict[str, str | CatalogTable],
    as_of=None,
    include_end: bool = False,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Rebuild all four subject tables over a range; see :func:`split_subject_days`."""
    days = expand_range(spark, begin, end, include_end)
    return split_subject_days(spark, tables, days, targets, as_of, files_per_day)


def load_whole_log(spark: SparkSession, log_table: CatalogTable, targets: dict[str, CatalogTable], as_of=None,
                   files_per_day: int = DEFAULT_FILES_PER_DAY) -> DataFrame:
    """Load every real day of a catalog log into the four existing subject tables of the catalog.

    Days without rows of a subject, and days that the log doesn't have, stay as stored. Each day is
    replaced whole, so a rerun after a stop gives the same tables. Returns (subject, bdp_day, rows, sessions)
    for every day that the tables hold afterwards.
    """
    real_days = read_release_log(spark, log_table).where(parse_day_strict(DAY_COL).isNotNull())
    held = []
    for name, subject in SUBJECTS.items():
        insert_days(subject_rows(real_days, subject, as_of), targets[name].name, "overwrite", files_per_day)
        table = spark.table(targets[name].name).groupBy(F.lit(name).alias("subject"), DAY_COL)
        held.append(table.agg(F.count("*").alias("rows"), F.countDistinct("release_session").alias("sessions")))
    return reduce(DataFrame.unionByName, held)


def run_load_requests(
    spark: SparkSession,
    tables: str,
    targets: dict[str, str | CatalogTable],
    rejections: str,
    as_of=None,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Carry out every queued reload request.

    Accepted requests expand to (request_id, subject, bdp_day) rows in Spark.
    Each subject is then reloaded once for the union of its requested days,
    so resubmitted requests never load a day twice and a rerun of the whole
    queue rewrites the same days with the same rows. Rejected requests are
    written with their reason to ``rejections``, partitioned by the day they
    were requested, replacing only those days. Returns one row per accepted
    request and day with the log rows of that day and stage.
    """
    requests = read_load_request(spark, tables)
    accepted = accepted_request_days(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = rejected_requests(requests).withColumn(
            "requested_day", F.to_date("requested_at").cast("string")
        )
        write_days(rejected, rejections, "overwrite", files_per_day, target_columns=rejected.columns,
                   day_col="requested_day")
        wanted = accepted.select("subject", "stage", DAY_COL).distinct()
        pairs = wanted.collect()
        for name, subject in SUBJECTS.items():
            days = sorted({r[DAY_COL] for r in pairs if r["subject"] == name})
            if days:
                load_subject_days(spark, tables, subject, days, targets[name], as_of, files_per_day)
        wanted_small = broadcast_if_small(wanted.select("stage", DAY_COL), 1_000_000)
        counts = (
            read_release_log(spark, tables, sorted({r[DAY_COL] for r in pairs}))
            .select(F.col("release_status").alias("stage"), DAY_COL)
            .join(wanted_small, ["stage", DAY_COL], "left_semi")
            .groupBy("stage", DAY_COL)
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
        )
        report = (
            accepted.join(counts, ["stage", DAY_COL], "left")
            .select(
                "request_id",
                "subject",
                DAY_COL,
                F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
            )
        )
        return report
    finally:
        accepted.unpersist()


def compact_days(
    spark: SparkSession,
    path: str,
    schema,
    files_per_day: int = DEFAULT_FILES_PER_DAY,
) -> DataFrame:
    """Rewrite a day-partitioned table so each day holds at most ``files_per_day`` files.

    The rewritten days are published as a whole before they replace the old ones, so a
    stop at any time loses and doubles no row (see ``adfunnel.operators.replacement``).
    """

    def bounded(rows: DataFrame) -> DataFrame:
        return bound_files(rows, files_per_day)

    finish_replacement(spark, path, schema, DAY_COL, bounded)
    replace_partitions(read_days(spark, path, schema), path, DAY_COL, bounded)
    return read_days(spark, path, schema)


def subject_load_preview(spark: SparkSession, tables: str) -> DataFrame:
    """What a reload of every day would write, per subject and day, before running it.

    rows and sessions count the log rows and distinct sessions of the
    subject's stage; missing_key counts rows whose key payload field is absent
    (the ID number for target customers, the phone for registrations; always
    0 for exposures and clicks, which read no payload).
    """
    log_rows = read_release_log(spark, tables)
    codes = [s.stage for s in SUBJECTS.values()]
    name = F.lit(None).cast("string")
    for s in SUBJECTS.values():
        name = F.when(F.col("release_status") == F.lit(s.stage), F.lit(s.name)).otherwise(name)
    payload = payload_map(F.col("exts"))
    key_missing = (
        F.when(F.col("release_status") == F.lit("01"), payload["idcard"].isNull())
        .when(F.col("release_status") == F.lit("06"), payload["user_register"].isNull())
        .otherwise(F.lit(False))
    )
    return (
        log_rows.where(status_in(codes))
        .select(name.alias("subject"), DAY_COL, "release_session", key_missing.alias("missing"))
        .groupBy("subject", DAY_COL)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("release_session").alias("sessions"),
            F.count(F.when(F.col("missing"), F.lit(1))).alias("missing_key"),
        )
    )


def audit_day_table(spark: SparkSession, path: str | CatalogTable, schema) -> DataFrame:
    """Rows, data files and newest event time per day of a written day-partitioned table.

    Files are counted from the scan's ``_metadata.file_path`` column, so the
    audit checks the per-day file bound of a load without listing folders on
    the driver.
    """
    table = spark.table(path.name) if isinstance(path, CatalogTable) else spark.read.schema(schema).parquet(path)
    return table.groupBy(DAY_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.col("_metadata.file_path")).alias("files"),
        F.max("ct").alias("newest_ct"),
    )


def audit_subject_tables(spark: SparkSession, targets: dict[str, str | CatalogTable]) -> DataFrame:
    """``audit_day_table`` of each written subject table, labelled by subject."""
    parts = [
        audit_day_table(spark, targets[name], s.schema).select(F.lit(name).alias("subject"), "*")
        for name, s in SUBJECTS.items()
        if target_columns_of(spark, targets[name]) is not None
    ]
    if not parts:
        return spark.createDataFrame([], "subject string, bdp_day string, rows bigint, files bigint, newest_ct bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
