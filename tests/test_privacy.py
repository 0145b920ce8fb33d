"""The export without identities and erasure on request. ID numbers and secrets are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from adfunnel.operators.sinks import write_days
from adfunnel.plans import privacy
from adfunnel.schema import CUSTOMER_SCHEMA, LOG_SCHEMA
from adfunnel.sources.tables import read_customer_store, read_release_log, read_table
from compare import normalise_rows

SECRET = "made-up-secret-for-tests"


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


def all_bytes(folder):
    return b"".join(open(os.path.join(at, f), "rb").read() for at, _, files in os.walk(folder) for f in files)


def test_masked_export(spark, odd, scratch):
    out = privacy.export_masked_customers(spark, odd, SECRET, scratch)
    stored = read_customer_store(spark, odd)
    assert rows_of(out.drop("person_key", "device_key")) == rows_of(stored.select(*privacy.SHARED_COLUMNS))
    pairs = stored.select("idcard", privacy.pseudonym(F.col("idcard"), SECRET, "person").alias("key"))
    assert SECRET not in pairs._jdf.queryExecution().toString()
    found = set(map(tuple, pairs.distinct().collect()))
    assert len({i for i, _ in found}) == len({k for _, k in found}) == len(found)
    assert (None, None) in found or all(i is not None for i, _ in found)
    assert rows_of(out.select("person_key")) == rows_of(pairs.select("key"))
    other = {r[0] for r in stored.select(privacy.pseudonym(F.col("idcard"), "another", "person")).distinct().collect()}
    assert not (other - {None}) & {k for _, k in found}
    written = all_bytes(scratch)
    assert not any(i.encode() in written for i, _ in found if i and len(i) > 9)


@pytest.fixture()
def copies(spark, built, scratch):
    paths = os.path.join(scratch, "log"), os.path.join(scratch, "store")
    write_days(read_release_log(spark, built), paths[0])
    write_days(read_customer_store(spark, built), paths[1])
    return paths


def test_erasure_takes_whole_sessions_and_leaves_no_copy(spark, built, copies):
    people = spark.createDataFrame([("９９0001-19900307-0031",), ("--",), (None,)], "idcard string")
    before = [rows_of(read_release_log(spark, built)), rows_of(read_customer_store(spark, built))]
    report = {tuple(r) for r in privacy.erase_people(spark, people, *copies).collect()}
    gone = {"s1", "s3", "s9"}  # s3 by its full-width number
    for path, schema, held in zip(copies, (LOG_SCHEMA, CUSTOMER_SCHEMA), before):
        assert rows_of(read_table(spark, path, schema)) == normalise_rows(row for row in held.elements() if row[0] not in gone)
    assert {r for r in report if r[0] == "customer_store"} == {("customer_store", "2024-02-10", 0, 1), ("customer_store", "2024-03-01", 0, 2)}
    assert sum(r[3] for r in report if r[0] == "release_log") == sum(n for row, n in before[0].items() if row[0] in gone)
    assert b"990001199003070031" not in b"".join(map(all_bytes, copies))
    assert all(r.removed == 0 for r in privacy.erase_people(spark, people, *copies).collect())


def test_erasure_refuses_while_a_stopped_writer_left_rows(spark, copies):
    read_table(spark, copies[0], LOG_SCHEMA).write.parquet(os.path.join(copies[0], "_replacing-old"))
    os.remove(os.path.join(copies[0], "_replacing-old", "_SUCCESS"))
    with pytest.raises(RuntimeError, match="_replacing-old"):
        privacy.erase_people(spark, spark.createDataFrame([("1",)], "idcard string"), *copies)
