"""A writer that stops while it replaces partitions loses nothing."""

import os
import shutil

import pytest

from adfunnel.operators import replacement
from adfunnel.operators.sinks import read_days, write_days
from adfunnel.plans import loads, upserts
from adfunnel.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from adfunnel.sources.tables import read_customer_store, read_table
from compare import normalise_rows

EARLY, LATE = ["2024-03-01", "2024-03-02"], ["2024-03-03", "2024-03-04"]


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


class Stopped(Exception):
    pass


def stop_before_publishing(monkeypatch):
    """The staged rows are there, but without the file that publishes them."""

    def stop(spark, staged, *_):
        os.remove(os.path.join(staged, replacement.PUBLISHED))
        raise Stopped

    monkeypatch.setattr(replacement, "put_in_place", stop)


def stop_within_swap(monkeypatch):
    """One old partition is deleted already and nothing has been moved in."""

    def stop(spark, staged, path, *_):
        taken = sorted(d for d in os.listdir(staged) if "=" in d and os.path.isdir(os.path.join(path, d)))
        shutil.rmtree(os.path.join(path, taken[0]))
        raise Stopped

    monkeypatch.setattr(replacement, "put_in_place", stop)


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_within_swap])
def test_stopped_compaction(spark, odd, scratch, monkeypatch, stop):
    store = os.path.join(scratch, "store")
    stored = read_customer_store(spark, odd)
    write_days(stored, store, files_per_day=16, target_columns=list(CUSTOMER_COLUMNS))
    with monkeypatch.context() as patch:
        stop(patch)
        with pytest.raises(Stopped):
            loads.compact_days(spark, store, CUSTOMER_SCHEMA)
    assert rows_of(read_days(spark, store, CUSTOMER_SCHEMA)) == rows_of(stored)
    assert rows_of(loads.compact_days(spark, store, CUSTOMER_SCHEMA)) == rows_of(stored)
    assert rows_of(read_table(spark, store, CUSTOMER_SCHEMA)) == rows_of(stored)


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_within_swap])
def test_stopped_user_upsert(spark, odd, scratch, monkeypatch, stop):
    def load(days, name):
        paths = os.path.join(scratch, name, "facts"), os.path.join(scratch, name, "users")
        return upserts.upsert_registered_users(spark, odd, days, *paths, buckets=2)

    load(EARLY, "clean")
    clean = rows_of(load(LATE, "clean"))
    before = rows_of(load(EARLY, "stopped"))
    with monkeypatch.context() as patch:
        stop(patch)
        with pytest.raises(Stopped):
            load(LATE, "stopped")
    users = os.path.join(scratch, "stopped", "users")
    seen = replacement.read_whole(spark, users, upserts.REGISTERED_USER_SCHEMA, "bucket")
    assert rows_of(seen.select(*upserts.REGISTERED_USER_COLUMNS)) == (before if stop is stop_before_publishing else clean)
    assert rows_of(load(LATE, "stopped")) == clean


def test_day_load_finishes_an_older_replacement_first(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], "v string, bdp_day string").schema
    path = os.path.join(scratch, "t")
    write_days(spark.createDataFrame([("old", "d1"), ("kept", "d2")], schema), path)
    with monkeypatch.context() as patch:
        stop_within_swap(patch)
        with pytest.raises(Stopped):
            loads.compact_days(spark, path, schema)
    write_days(spark.createDataFrame([("new", "d1")], schema), path)
    want = [("kept", "d2"), ("new", "d1")]
    assert sorted(map(tuple, read_days(spark, path, schema).collect())) == want
    assert sorted(map(tuple, read_table(spark, path, schema).collect())) == want


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_one_file_for_each_small_partition(spark, scratch, adaptive):
    """Streams write without adaptive execution."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        replacement.replace_partitions(spark.range(0, 1000, 1, 8).selectExpr("id", "id % 5 AS part"), scratch, "part")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    stored = spark.read.parquet(scratch)
    assert stored.count() == 1000 and len(stored.inputFiles()) == 5
