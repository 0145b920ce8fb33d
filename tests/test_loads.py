"""Subject loads, backfills, splits, compaction and the reload queue."""

import os
import re

import pytest
from pyspark.sql import functions as F

from adfunnel.operators.sinks import CatalogTable, insert_days, read_days, write_days
from adfunnel.operators.subjects import all_subject_rows
from adfunnel.plans import loads
from adfunnel.schema import CUSTOMER_COLUMNS, CUSTOMER_PAYLOAD_KEYS, CUSTOMER_SCHEMA, LOG_SCHEMA, SUBJECTS
from adfunnel.sources.tables import read_customer_store, read_release_log
from compare import normalise_rows

AS_OF = "2024-12-31"
DAY = "2024-03-15"


def expected_customer_rows(spark, tables, days):
    """Key-by-key extraction and Python regexes: an independent statement of the customer rows."""
    log = read_release_log(spark, tables).where(F.col("bdp_day").isin(days) & (F.col("release_status") == "01"))
    fields = [F.get_json_object("exts", f"$.{k}").alias(k) for k in CUSTOMER_PAYLOAD_KEYS]
    out = []
    for r in log.select("*", *fields).collect():
        idc = r["idcard"]
        m10 = re.search(r"[0-9]{10,}", idc) if idc is not None else None
        m17 = re.search(r"[0-9]{17,}", idc) if idc is not None else None
        row = dict(r.asDict())
        row["age"] = 2024 - int(m10.group(0)[6:10]) if m10 else None
        row["gender"] = int(m17.group(0)[16]) % 2 if m17 else None
        out.append(tuple(row[c] for c in CUSTOMER_COLUMNS))
    return normalise_rows(out)


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


def data_files(path, day):
    folder = os.path.join(path, f"bdp_day={day}")
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_customer_day_load_matches_independent_statement(spark, odd, scratch):
    target = os.path.join(scratch, "customer")
    got = loads.load_subject_day(spark, odd, "customer", DAY, target, AS_OF)
    assert got.columns == list(CUSTOMER_COLUMNS)
    assert rows_of(got) == expected_customer_rows(spark, odd, [DAY])
    assert len(data_files(target, DAY)) <= 4


def test_rerun_leaves_same_table(spark, odd, scratch):
    target = os.path.join(scratch, "click")
    first = rows_of(loads.load_subject_day(spark, odd, "click", DAY, target))
    second = rows_of(loads.load_subject_day(spark, odd, "click", DAY, target))
    assert first == second
    assert first == rows_of(read_days(spark, target, SUBJECTS["click"].schema))


def test_range_load_equals_daily_loads(spark, odd, scratch):
    ranged = rows_of(loads.backfill_subject(spark, odd, "registration", "2024-03-05", "2024-03-09",
                                            os.path.join(scratch, "r1")))
    daily = sum((rows_of(loads.load_subject_day(spark, odd, "registration", d, os.path.join(scratch, "r2")))
                 for d in ["2024-03-05", "2024-03-06", "2024-03-07", "2024-03-08"]), start=normalise_rows([]))
    assert ranged == daily
    assert sum(ranged.values()) > 0


@pytest.mark.parametrize("begin,end", [("2024-03-09", "2024-03-05"), (None, "2024-03-05"), ("2024-3-5", "2024-03-09")])
def test_unusable_range_writes_nothing(spark, odd, scratch, begin, end):
    target = os.path.join(scratch, "x")
    out = loads.backfill_subject(spark, odd, "exposure", begin, end, target)
    assert out.count() == 0
    assert not os.path.exists(target)


def test_customer_backfill_keeps_other_days(spark, odd, scratch):
    store = os.path.join(scratch, "store")
    stored = read_customer_store(spark, odd)
    write_days(stored, store, "overwrite", target_columns=list(CUSTOMER_COLUMNS))
    before = {d: rows_of(read_days(spark, store, CUSTOMER_SCHEMA, [d]))
              for d in [r[0] for r in stored.select("bdp_day").distinct().collect()]}
    range_days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    for _ in range(2):  # a rerun after a stop ends with the same table
        loads.backfill_subject(spark, odd, "customer", "2024-03-01", "2024-03-04", store, AS_OF)
        for d, rows in before.items():
            if d not in range_days:
                assert rows_of(read_days(spark, store, CUSTOMER_SCHEMA, [d])) == rows
        for d in range_days:
            assert rows_of(read_days(spark, store, CUSTOMER_SCHEMA, [d])) == expected_customer_rows(spark, odd, [d])
            assert len(data_files(store, d)) <= 4


def test_split_equals_the_four_loads(spark, odd, scratch):
    targets = {n: os.path.join(scratch, n) for n in SUBJECTS}
    split = loads.split_subject_day(spark, odd, DAY, targets, AS_OF)
    singles = normalise_rows([])
    for name in SUBJECTS:
        one = loads.load_subject_day(spark, odd, name, DAY, os.path.join(scratch, "single_" + name), AS_OF)
        singles += rows_of(one.select(F.lit(name).alias("subject"), *split.columns[1:]))
    assert rows_of(split) == singles
    customer = read_days(spark, targets["customer"], CUSTOMER_SCHEMA, [DAY])
    assert rows_of(customer) == expected_customer_rows(spark, odd, [DAY])


def test_all_subjects_backfill_counts(spark, odd, scratch):
    targets = {n: os.path.join(scratch, n) for n in SUBJECTS}
    report = loads.backfill_all_subjects(spark, odd, "2024-03-05", "2024-03-08", targets, AS_OF)
    log = read_release_log(spark, odd)
    for r in report.collect():
        stage = SUBJECTS[r["subject"]].stage
        n = log.where((F.col("bdp_day") == r["bdp_day"]) & (F.col("release_status") == stage)).count()
        assert r["rows_written"] == n
        assert read_days(spark, targets[r["subject"]], SUBJECTS[r["subject"]].schema, [r["bdp_day"]]).count() == n


def test_append_keeps_stored_rows(spark, odd, scratch):
    store = os.path.join(scratch, "store")
    stored = read_customer_store(spark, odd)
    write_days(stored, store, "overwrite", target_columns=list(CUSTOMER_COLUMNS))
    after = loads.append_subject_day(spark, odd, "customer", DAY, store, AS_OF)
    assert rows_of(after) == rows_of(stored) + expected_customer_rows(spark, odd, [DAY])


def test_compaction_keeps_rows_and_bounds_files(spark, odd, scratch):
    store = os.path.join(scratch, "store")
    stored = read_customer_store(spark, odd)
    write_days(stored, store, "overwrite", files_per_day=16, target_columns=list(CUSTOMER_COLUMNS))
    out = loads.compact_days(spark, store, CUSTOMER_SCHEMA)
    assert rows_of(out) == rows_of(stored)
    for d in os.listdir(store):
        if d.startswith("bdp_day="):
            assert len(data_files(store, d[len("bdp_day="):])) <= 4


def test_load_request_run(spark, sf001, scratch):
    targets = {n: os.path.join(scratch, n) for n in SUBJECTS}
    report = loads.run_load_requests(spark, sf001, targets, os.path.join(scratch, "rejected"))
    log = read_release_log(spark, sf001)
    counts = {(r[0], r[1]): r[2] for r in log.groupBy("bdp_day", "release_status").count().collect()}
    rows = report.collect()
    assert rows
    for r in rows:
        assert r["rows_loaded"] == counts.get((r["bdp_day"], SUBJECTS[r["subject"]].stage), 0)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert set(rejected.columns) >= {"request_id", "reason"}
    requests = spark.read.parquet(os.path.join(sf001, "load_request.parquet"))
    accepted_ids = {r["request_id"] for r in rows}
    rejected_ids = {r["request_id"] for r in rejected.collect()}
    assert not accepted_ids & rejected_ids
    assert accepted_ids | rejected_ids <= {r["request_id"] for r in requests.collect()}


def test_per_day_backfill_equals_one_job(spark, odd, scratch):
    one = rows_of(loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-09", os.path.join(scratch, "a")))
    each = rows_of(loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-09", os.path.join(scratch, "b"),
                                          per_day=True))
    assert one == each and sum(one.values()) > 0


def test_loads_on_built_rows(spark, built, scratch):
    got = loads.load_subject_day(spark, built, "customer", "2024-03-01", os.path.join(scratch, "c"), AS_OF)
    assert rows_of(got) == expected_customer_rows(spark, built, ["2024-03-01"])
    by_session = {(r["release_session"], r["idcard"]): (r["age"], r["gender"]) for r in got.collect()}
    assert by_session[("s2", "99000119851231002X")] == (39, 0)
    assert by_session[("s2", "990001203001010011")] == (-6, 1)
    assert by_session[("s3", "ID:99000119900307004")] == (34, 0)
    assert by_session[("s3", "990001900307003")] == (-6979, None)
    assert by_session[("s3", None)] == (None, None)
    regs = loads.load_subject_days(spark, built, "registration", ["2024-03-01", "2024-03-02", "2024-03-08"],
                                   os.path.join(scratch, "r"))
    assert sorted((r["release_session"], r["phone"]) for r in regs.collect()) == [
        ("s1", "138-0000-0001"), ("s2", "13800000001"), ("s5", ""), ("s5", "138-0000-0001 ")]


def test_request_queue_on_built_rows(spark, built, scratch):
    targets = {n: os.path.join(scratch, n) for n in SUBJECTS}
    report = loads.run_load_requests(spark, built, targets, os.path.join(scratch, "rejected"))
    got = sorted((r["request_id"], r["subject"], r["bdp_day"], r["rows_loaded"]) for r in report.collect())
    registration_days = [f"2024-03-{d:02d}" for d in range(1, 9)]
    want = [(1, "customer", "2024-03-01", 8), (1, "customer", "2024-03-02", 0), (2, "click", "2024-03-01", 3)]
    for rid in (7, 8):  # 2024-02-30 clamps to 2024-02-29
        want += [(rid, "registration", "2024-02-29", 0)]
        want += [(rid, "registration", d, {"2024-03-01": 1, "2024-03-02": 1, "2024-03-08": 2}.get(d, 0))
                 for d in registration_days]
    want += [(10, "click", "2024-04-30", 0)]
    assert got == sorted(want)
    reasons = {r["request_id"]: r["reason"] for r in spark.read.parquet(os.path.join(scratch, "rejected")).collect()}
    assert reasons == {3: "unknown_subject", 4: "unknown_subject", 5: "reversed", 6: "unparseable",
                       9: "unparseable"}


def test_audit_counts_rows_and_files(spark, odd, scratch):
    targets = {n: os.path.join(scratch, n) for n in SUBJECTS}
    report = {(r["subject"], r["bdp_day"]): r["rows_written"]
              for r in loads.backfill_all_subjects(spark, odd, "2024-03-01", "2024-03-31", targets, AS_OF).collect()}
    audit = loads.audit_subject_tables(spark, targets).collect()
    assert {(r["subject"], r["bdp_day"]): r["rows"] for r in audit} == report
    for r in audit:
        assert 1 <= r["files"] <= 4
        assert r["files"] == len(data_files(targets[r["subject"]], r["bdp_day"]))


def test_one_pass_equals_separate_writes(spark, odd, scratch):
    apart = {n: os.path.join(scratch, n) for n in SUBJECTS}
    root = os.path.join(scratch, "together")
    together = loads.subject_paths(root)
    a = rows_of(loads.backfill_all_subjects(spark, odd, "2024-03-01", "2024-03-08", apart, AS_OF))
    for _ in range(2):  # a rerun gives the same tables
        b = rows_of(loads.backfill_all_subjects(spark, odd, "2024-03-01", "2024-03-08", root, AS_OF))
        assert a == b
    for n, s in SUBJECTS.items():
        assert rows_of(read_days(spark, apart[n], s.schema)) == rows_of(read_days(spark, together[n], s.schema))
        assert all(len(data_files(together[n], f"2024-03-0{d}")) <= 4 for d in range(1, 8))
    # a later load of one subject goes on in the same table
    loads.load_subject_day(spark, odd, "click", DAY, together["click"])
    assert {r[0] for r in read_days(spark, together["click"], SUBJECTS["click"].schema).select("bdp_day").distinct().collect()} == {
        DAY, *(f"2024-03-0{d}" for d in range(1, 8))}


def test_one_pass_reads_the_log_once(spark, odd):
    plan = all_subject_rows(read_release_log(spark, odd, [DAY]), AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EqualTo(bdp_day" in plan.replace("In(bdp_day, [2024-03-15])", "EqualTo(bdp_day")


@pytest.mark.parametrize("together", [True, False])
def test_split_reports_only_what_it_wrote(spark, built, scratch, together):
    targets = scratch if together else {n: os.path.join(scratch, n) for n in SUBJECTS}
    first = loads.split_subject_day(spark, built, "2024-03-01", targets, AS_OF)
    assert {r.subject for r in first.select("subject").distinct().collect()} == {"customer", "exposure", "click", "registration"}
    changed = os.path.join(scratch, "log")  # the same day without its clicks
    read_release_log(spark, built).where("release_status is distinct from '04'").write.parquet(os.path.join(changed, "release_log.parquet"))
    again = loads.split_subject_day(spark, changed, "2024-03-01", targets, AS_OF)
    assert again.where("subject = 'click'").count() == 0 and again.count() > 0


@pytest.fixture()
def catalog(spark, odd, scratch):
    """The log and the four targets as plain catalog tables; the customer table holds an earlier load."""
    tag = os.path.basename(scratch).replace("-", "_")
    tables = {"log": LOG_SCHEMA, **{n: s.schema for n, s in SUBJECTS.items()}}
    for name, schema in tables.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name}_{tag} ({columns}) USING parquet PARTITIONED BY (bdp_day) LOCATION '{scratch}/{name}'")
    insert_days(read_release_log(spark, odd), f"log_{tag}")
    insert_days(read_customer_store(spark, odd), f"customer_{tag}")
    yield {name: CatalogTable(f"{name}_{tag}") for name in tables}
    for name in tables:
        spark.sql(f"DROP TABLE {name}_{tag}")


def test_catalog_load(spark, odd, catalog, scratch):
    stored = normalise_rows(tuple(r) for r in read_customer_store(spark, odd).collect())
    days = sorted(r[0] for r in read_release_log(spark, odd).select("bdp_day").distinct().collect())
    report = rows_of(loads.load_whole_log(spark, catalog["log"], catalog, AS_OF))
    held = {name: rows_of(spark.table(catalog[name].name).select(*s.columns)) for name, s in SUBJECTS.items()}
    for name, subject in SUBJECTS.items():
        want = rows_of(loads.load_subject_days(spark, odd, name, days, os.path.join(scratch, "path", name), AS_OF))
        if name == "customer":  # days that the log lacks stay
            loaded = {row[-1] for row in want}
            want += normalise_rows(row for row in stored.elements() if row[-1] not in loaded)
        assert held[name] == want
        assert all(len(data_files(os.path.join(scratch, name), d)) <= 4 for d in {row[-1] for row in want} & set(days))
    counted = [(name, day) for name, rows in held.items() for day in {row[-1] for row in rows}]
    assert sorted(row[:2] for row in report.elements()) == sorted(counted)
    # day by day, newest first, over the loaded tables: nothing changes
    for name in SUBJECTS:
        for day in days[:1:-9]:
            loads.load_subject_day(spark, catalog["log"], name, day, catalog[name], AS_OF)
        assert rows_of(spark.table(catalog[name].name).select(*SUBJECTS[name].columns)) == held[name]


def test_loads_into_catalog_tables(spark, odd, scratch):
    from adfunnel.operators.sinks import create_day_table

    name = "dw_click_" + os.path.basename(scratch).replace("-", "_")
    table = CatalogTable(name)
    create_day_table(spark, name, SUBJECTS["click"].schema, location=os.path.join(scratch, "tbl"))
    try:
        seeded = loads.load_subject_day(spark, odd, "click", "2024-03-01", table)
        before = rows_of(seeded)
        loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-08", table)
        loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-08", table)
        assert rows_of(spark.table(name).where("bdp_day = '2024-03-01'")) == before
        want = rows_of(loads.backfill_subject(spark, odd, "click", "2024-03-05", "2024-03-08",
                                              os.path.join(scratch, "path")))
        got = rows_of(spark.table(name).where("bdp_day >= '2024-03-05'").select(*SUBJECTS["click"].columns))
        assert got == want
        audit = loads.audit_subject_tables(spark, {"click": table, "customer": os.path.join(scratch, "none"),
                                                   "exposure": os.path.join(scratch, "none"),
                                                   "registration": os.path.join(scratch, "none")}).collect()
        assert audit and all(1 <= r["files"] <= 4 for r in audit)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
