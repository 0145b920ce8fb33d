"""Day-partitioned sink behaviour on a two-column table seeded with (a, d1), (b, d2)."""

import os

import pytest
from pyspark.sql import types as T

from adfunnel.operators.sinks import insert_days, read_days, write_days
from compare import normalise_rows

SCHEMA = T.StructType([T.StructField("v", T.StringType()), T.StructField("day", T.StringType())])


def seeded(spark, scratch):
    path = os.path.join(scratch, "t")
    write_days(spark.createDataFrame([("a", "d1"), ("b", "d2")], SCHEMA), path, day_col="day")
    return path


def table(spark, path):
    return normalise_rows(tuple(r) for r in read_days(spark, path, SCHEMA, day_col="day").collect())


def test_overwrite_replaces_only_written_days_and_is_idempotent(spark, scratch):
    path = seeded(spark, scratch)
    for _ in range(2):
        write_days(spark.createDataFrame([("c", "d2")], SCHEMA), path, "overwrite", day_col="day")
        assert table(spark, path) == normalise_rows([("a", "d1"), ("c", "d2")])


def test_overwrite_with_no_rows_changes_nothing(spark, scratch):
    path = seeded(spark, scratch)
    write_days(spark.createDataFrame([], SCHEMA), path, "overwrite", day_col="day")
    assert table(spark, path) == normalise_rows([("a", "d1"), ("b", "d2")])


def test_append_adds_rows(spark, scratch):
    path = seeded(spark, scratch)
    write_days(spark.createDataFrame([("c", "d2")], SCHEMA), path, "append", day_col="day")
    assert table(spark, path) == normalise_rows([("a", "d1"), ("b", "d2"), ("c", "d2")])


def test_columns_are_matched_by_name(spark, scratch):
    path = seeded(spark, scratch)
    swapped = spark.createDataFrame([("d2", "c")], "day string, v string")
    write_days(swapped, path, "overwrite", day_col="day")
    assert table(spark, path) == normalise_rows([("a", "d1"), ("c", "d2")])


def test_missing_column_fails_and_leaves_target(spark, scratch):
    path = seeded(spark, scratch)
    with pytest.raises(ValueError):
        write_days(spark.createDataFrame([("d2",)], "day string"), path, "overwrite", day_col="day")
    assert table(spark, path) == normalise_rows([("a", "d1"), ("b", "d2")])


def test_only_overwrite_and_append_are_accepted(spark, scratch):
    path = seeded(spark, scratch)
    with pytest.raises(ValueError):
        write_days(spark.createDataFrame([("c", "d2")], SCHEMA), path, "ignore", day_col="day")


def test_file_bound_per_day(spark, scratch):
    path = os.path.join(scratch, "many")
    rows = [(f"v{i}", f"2024-01-{1 + i % 30:02d}") for i in range(3000)]
    write_days(spark.createDataFrame(rows, SCHEMA), path, "overwrite", files_per_day=4, day_col="day")
    days = [d for d in os.listdir(path) if d.startswith("day=")]
    assert len(days) == 30
    for d in days:
        files = [f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 4
    assert sum(table(spark, path).values()) == 3000


def test_catalog_table_overwrite_keeps_other_days(spark, scratch):
    from adfunnel.operators.sinks import create_day_table, insert_days
    from adfunnel.sources.tables import read_named_table

    name = "sink_test_" + os.path.basename(scratch).replace("-", "_")
    create_day_table(spark, name, SCHEMA, location=os.path.join(scratch, "tbl"), day_col="day")
    try:
        insert_days(spark.createDataFrame([("a", "d1"), ("b", "d2")], SCHEMA), name, "append", day_col="day")
        insert_days(spark.createDataFrame([("d2", "c")], "day string, v string"), name, "overwrite", day_col="day")
        got = normalise_rows(tuple(r) for r in read_named_table(spark, name, ["v", "day"]).collect())
        assert got == normalise_rows([("a", "d1"), ("c", "d2")])
        with pytest.raises(ValueError):
            insert_days(spark.createDataFrame([("d2",)], "day string"), name, "overwrite", day_col="day")
        assert read_named_table(spark, name, days=["d1"], day_col="day").count() == 1
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_copies_spread_over_the_day_buckets(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.sinks import bound_files

    rows = [("same", "d1")] * 4000 + [(f"v{i}", "d1") for i in range(100)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        placed = bound_files(spark.createDataFrame(rows, SCHEMA).repartition(8), 4, width=64, day_col="day")
        per_task = [r[1] for r in placed.where(F.col("v") == "same")
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(per_task) == 4000
    assert 2 <= len(per_task) <= 4
    assert max(per_task) <= 0.75 * 4000


def test_one_day_loads_keep_other_days_of_a_plain_table(spark):
    """A table that others created doesn't carry our option, and the session default is static."""
    name = "plain_day_table"
    spark.sql(f"CREATE TABLE {name} (x INT, bdp_day STRING) USING parquet PARTITIONED BY (bdp_day)")
    for x, day in ((1, "2024-03-10"), (2, "2024-03-15"), (3, "2024-03-15")):
        insert_days(spark.createDataFrame([(x, day)], "x int, bdp_day string"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "2024-03-10"), (3, "2024-03-15")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_distinct_rows_keep_their_bucket_in_any_order(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.sinks import bound_files

    rows = [(f"v{i}", "d1") for i in range(500)]
    places = []
    for given in (rows, rows[::-1]):
        placed = bound_files(spark.createDataFrame(given, SCHEMA), 4, width=64, day_col="day", distinct=True)
        places.append({r[0]: r[1] for r in placed.select("v", F.spark_partition_id()).collect()})
    assert places[0] == places[1]
    assert 2 <= len(set(places[0].values())) <= 4
