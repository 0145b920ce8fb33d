"""Column functions on hand-made edge cases, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from adfunnel.functions import clock, days, idcard, payload, text


@pytest.fixture(params=[("true", "CORRECTED"), ("false", "LEGACY")], ids=["ansi", "legacy"])
def ansi(spark, request):
    """ANSI mode with the current time parser, then non-ANSI mode with the legacy (lenient) parser."""
    keys = ("spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy")
    before = [spark.conf.get(k) for k in keys]
    for k, v in zip(keys, request.param):
        spark.conf.set(k, v)
    yield
    for k, v in zip(keys, before):
        spark.conf.set(k, v)


def one_column(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


NORMALIZE_CASES = [
    ("2024-01-05", "2024-01-05"),
    ("2023-02-30", "2023-02-28"),
    ("2024-02-31", "2024-02-29"),
    ("2024-04-31", "2024-04-30"),
    ("2024-01-32", None),
    ("2024-01-00", None),
    ("2024-13-01", None),
    ("2024-1-5", None),
    ("20240105", None),
    ("0000-01-01", None),
    (" 2024-03-05", None),
    ("２０２４-０１-０５", None),
    (None, None),
]


def test_normalize_day(spark, ansi):
    got = one_column(spark, [c for c, _ in NORMALIZE_CASES], days.normalize_day)
    assert got == [e for _, e in NORMALIZE_CASES]


def test_normalize_day_compact_pattern(spark, ansi):
    got = one_column(spark, ["20240230", "20240105", "2024-01-05", "20241301"],
                     lambda c: days.normalize_day(c, days.COMPACT))
    assert got == ["20240229", "20240105", None, None]


def test_shift_day(spark, ansi):
    df = spark.createDataFrame(
        [("2024-02-28", 1), ("2024-01-01", -1), ("20240101", 1), ("2023-02-30", 1), (None, 1)], "v string, n int"
    )
    got = [r[0] for r in df.select(days.shift_day("v", F.col("n"))).collect()]
    assert got == ["20240229", "20231231", None, None, None]
    iso = [r[0] for r in df.select(days.shift_day("v", 3, days.ISO)).collect()]
    assert iso[:2] == ["2024-03-02", "2024-01-04"]


def test_compare_days(spark, ansi):
    df = spark.createDataFrame(
        [("2024-01-06", "2024-01-05"), ("2024-01-05", "2024-01-05"), ("2024-01-04", "2024-01-05"),
         (None, "2024-01-05"), ("2024-02-30", "2024-01-01")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(days.compare_days("a", "b")).collect()]
    assert got == [True, False, False, None, None]


RANGE_CASES = [
    ("2024-01-05", "2024-01-05", "ok", ["2024-01-05"]),
    ("2024-01-05", "2024-01-06", "ok", ["2024-01-05"]),
    ("2024-02-28", "2024-03-02", "ok", ["2024-02-28", "2024-02-29", "2024-03-01"]),
    ("2023-12-31", "2024-01-02", "ok", ["2023-12-31", "2024-01-01"]),
    ("2024-01-08", "2024-01-05", "reversed", None),
    (None, "2024-01-05", "unparseable", None),
    ("2024-01-05", None, "unparseable", None),
    ("2024-02-30", "2024-03-01", "ok", ["2024-02-29"]),
]


def test_range_status_and_days(spark, ansi):
    df = spark.createDataFrame([(b, e) for b, e, _, _ in RANGE_CASES], "b string, e string")
    rows = df.select(
        days.range_status("b", "e").alias("s"), days.range_days("b", "e").cast("array<string>").alias("d")
    ).collect()
    assert [r["s"] for r in rows] == [s for _, _, s, _ in RANGE_CASES]
    assert [r["d"] for r in rows] == [d for _, _, _, d in RANGE_CASES]


def test_range_days_inclusive(spark):
    df = spark.createDataFrame([("2024-01-05", "2024-01-07")], "b string, e string")
    got = df.select(days.range_days("b", "e", include_end=True).cast("array<string>")).first()[0]
    assert got == ["2024-01-05", "2024-01-06", "2024-01-07"]


# Made-up ID numbers for the test, including deliberately malformed ones.
ID_CASES = [
    ("990001199003070031", 1990, 34, 1),
    ("99000119851231002X", 1985, 39, 0),
    ("ID:990001199003070031", 1990, 34, 1),
    ("99000119900307004", 1990, 34, 0),
    ("9900011990", 1990, 34, None),
    ("990001900307003", 9003, -6979, None),
    ("990001203001010011", 2030, -6, 1),
    ("990001199", None, None, None),
    ("unknown", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("９９０００１１９９００３０７００３１", None, None, None),
    ("99000 1199003070031", 3070, -1046, None),
]


def test_id_fields(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "v string")
    rows = df.select(
        idcard.birth_year("v"), idcard.age("v", "2024-06-30"), idcard.gender("v")
    ).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in ID_CASES]


def test_age_band(spark):
    got = one_column(spark, [None, -1, 0, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 120, 121], idcard.age_band, "int")
    assert got == [None, "invalid", "0-17", "0-17", "18-24", "18-24", "25-34", "25-34", "35-44", "35-44",
                   "45-54", "45-54", "55-120", "55-120", "invalid"]


# Made-up payloads for the test, including deliberately corrupted JSON.
PAYLOAD_CASES = [
    ('{"a":"x"}', "x"),
    ('{"a":""}', ""),
    ('{"a":7}', "7"),
    ('{"a":true}', "true"),
    ('{"a":116.40}', "116.4"),
    ('{"a":121.00}', "121.0"),
    ('{"a":1e3}', "1000.0"),
    ('{"a":{"b": 1}}', '{"b":1}'),
    ('{"a":null}', None),
    ("{}", None),
    ('{"A":"x"}', None),
    ('[{"a":"x"}]', None),
    ("not json", None),
    ('{"a":"x","b":', None),
    (None, None),
    ('{"a":"x","a":"y"}', "x"),
    ("{'a':'x'}", "x"),
]


def test_payload_field(spark):
    got = one_column(spark, [c for c, _ in PAYLOAD_CASES], lambda c: payload.payload_map(c)["a"])
    assert got == [e for _, e in PAYLOAD_CASES]
    by_path = one_column(spark, [c for c, _ in PAYLOAD_CASES], lambda c: F.get_json_object(c, "$.a"))
    assert got == by_path


def test_payload_readable(spark):
    got = one_column(spark, ['{"a":1}', "{'a':1}", "{}", '{"a":', "not json", "[1]", '"s"', None],
                     payload.payload_readable)
    assert got == [True, True, True, False, False, False, False, False]


def test_clean_channel_and_digits(spark):
    # The phone numbers are made up for the test.
    got = one_column(spark, ["CH01", " ch01 ", "\tCh01\n", None, "ch 01"], text.clean_channel)
    assert got == ["ch01", "ch01", "ch01", None, "ch 01"]
    got = one_column(spark, ["138-0000-1111", "", None, "abc", " 139 "], text.digits_only)
    assert got == ["13800001111", None, None, None, "139"]


def test_clock(spark):
    got = spark.createDataFrame([(1709271153759,), (1709271153,), (0,), (-1,), (None,)], "ct long").select(
        clock.ct_day("ct"), clock.event_hour("ct")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("2024-03-01", "2024-03-01 05"),
        ("1970-01-20", "1970-01-20 18"),
        ("1970-01-01", "1970-01-01 00"),
        ("1969-12-31", "1969-12-31 23"),
        (None, None),
    ]


def test_clock_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = spark.createDataFrame([(1709251200000,)], "ct long").select(clock.event_hour("ct")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2024-03-01 00"


def test_decode_stage(spark):
    from adfunnel.operators.stages import decode_stage

    got = one_column(spark, ["00", "01", "04", "06", "07", "4", " 04", "", None], lambda c: decode_stage("v"))
    assert got == ["non_target", "target_customer", "click", "registration", None, None, None, None, None]
