"""Stored journeys and owner histories, attribution, bid costs and audiences. All rows are made up for the tests."""

import os
import random
from collections import defaultdict

import pytest

from adfunnel.plans import journeys, owners
from adfunnel.schema import LOG_SCHEMA
from adfunnel.sources.tables import read_release_log
from compare import normalise_rows

DAY_MS = 86_400_000
T0 = 1709251200000  # 2024-03-01 00:00 UTC
ANN, BOB = "990001199003070031", "99000119851231002X"


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


def write_log(spark, folder, rows):
    """Rows of (session, status, device, channel, payload, ct, day)."""
    full = [(s, status, device, None, "feed", channel, exts, ct, day) for s, status, device, channel, exts, ct, day in rows]
    spark.createDataFrame(full, LOG_SCHEMA).write.parquet(os.path.join(folder, "release_log.parquet"))
    return folder


def days_of(spark, tables):
    return sorted(r[0] for r in read_release_log(spark, tables).select("bdp_day").distinct().collect())


def test_late_rows_complete_a_journey(spark, scratch):
    log = write_log(spark, scratch, [
        ("s", "03", "d2", " CH2 ", None, T0 + 50, "2024-03-02"),
        ("s", "01", "d1", None, '{"matter_id":"m2"}', T0 + 10, "2024-03-01"),
        ("s", "01", None, "ch9", "{'matter_id':'m1'}", None, "2024-03-03"),
        ("s", "03", "d3", "ch3", '{"matter_id":"m0"}', T0 + 40, "2024-03-03"),
        ("t", "07", None, None, "not json", T0, "2024-03-02"),
    ])
    path = os.path.join(scratch, "journeys")
    for day in ("2024-03-02", "2024-03-03", "2024-03-01", "2024-03-03"):
        out = journeys.upsert_session_journeys(spark, log, [day], path)
    assert sorted(map(tuple, out.collect())) == [
        ("s", "2024-03-01", "2024-03-03", "d1", "feed", "ch2", "m1", T0 + 10, None, T0 + 40, None, None, None),
        ("t", "2024-03-02", "2024-03-02", None, "feed", None, None, None, None, None, None, None, None),
    ]


def test_journeys_do_not_depend_on_loading_order(spark, odd, scratch):
    days = days_of(spark, odd)
    want = rows_of(journeys.journeys_of(read_release_log(spark, odd)).select(*journeys.JOURNEY_COLUMNS))
    for name, batches in {"at once": [days], "newest first": [days[20:], days[5:25], days[:10]]}.items():
        for batch in batches:
            out = journeys.upsert_session_journeys(spark, odd, batch, os.path.join(scratch, name))
        assert rows_of(out) == want


def test_late_sightings_split_extend_and_join_periods(spark, scratch):
    seen = lambda idcard, at, day, device="d": ("s", "01", device, None, f'{{"idcard":"{idcard}"}}', T0 + at, day)
    log = write_log(spark, scratch, [
        seen(ANN, 10, "2024-03-01"), seen(ANN, 50, "2024-03-01"), seen(ANN, 50, "2024-03-01"),
        seen(BOB, 30, "2024-03-02"),  # splits Ann's period
        seen(BOB, 5 * DAY_MS, "2024-03-03"), seen(ANN, 5 * DAY_MS, "2024-03-04"),  # at one time the smaller number counts
        seen("unknown", 7, "2024-03-01"), seen(ANN + "\n", 7, "2024-03-01"), seen(ANN, 7, "2024-03-01", "0000-0"), seen(ANN, 7, "2024-03-01", None),
    ])
    paths = [os.path.join(scratch, n) for n in ("sightings", "owners")]
    load = lambda *days: sorted(map(tuple, owners.upsert_device_owners(spark, log, list(days), *paths).collect()), key=lambda r: r[2])
    assert load("2024-03-01") == [("d", ANN, T0 + 10, None)]
    assert load("2024-03-02") == [("d", ANN, T0 + 10, T0 + 30), ("d", BOB, T0 + 30, T0 + 50), ("d", ANN, T0 + 50, None)]
    later = [("d", ANN, T0 + 10, T0 + 30), ("d", BOB, T0 + 30, T0 + 50), ("d", ANN, T0 + 50, T0 + 5 * DAY_MS)]
    smaller = min(ANN, BOB)
    assert load("2024-03-04") == [*later[:2], ("d", ANN, T0 + 50, None)]
    assert load("2024-03-03", "2024-03-04") == ([*later, ("d", BOB, T0 + 5 * DAY_MS, None)] if smaller == BOB else [*later[:2], ("d", ANN, T0 + 50, None)])


def test_owner_history_does_not_depend_on_loading_order(spark, odd, scratch):
    days = days_of(spark, odd)
    found = {}
    for name, batches in {"once": [days], "mixed": [days[20:], days[5:25], days[:10], days[3:4]]}.items():
        for batch in batches:
            out = owners.upsert_device_owners(spark, odd, batch, os.path.join(scratch, name + "-s"), os.path.join(scratch, name))
        found[name] = rows_of(out)
    assert found["once"] == found["mixed"]
    periods = defaultdict(list)
    for device, idcard, start, end in found["once"]:
        periods[device].append((start, end, idcard))
    for own in map(sorted, periods.values()):
        assert own[-1][1] is None
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(own, own[1:]))
