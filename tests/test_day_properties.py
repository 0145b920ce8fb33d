"""Day parsing, clamping and range expansion against a plain-Python calendar, on generated text."""

import calendar
import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.functions import days

digits2 = st.integers(0, 33).map(lambda n: f"{n:02d}")
years = st.one_of(st.integers(0, 9999).map(lambda n: f"{n:04d}"), st.sampled_from(["2024", "2023", "0001", "0000"]))
iso_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", years, digits2, digits2),
    st.builds(lambda y, m, d: f"{y}{m}{d}", years, digits2, digits2),
    st.builds(lambda y, m, d: f" {y}-{m}-{d}", years, digits2, digits2),
    st.builds(lambda y, m, d: f"{y}-{int(m)}-{d}", years, digits2, digits2),
    st.text(alphabet="0123456789-/ x", max_size=11),
    st.none(),
)


def lenient(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    y, m, d = text[:4], text[5:7], text[8:]
    if not (y.isdigit() and m.isdigit() and d.isdigit() and y.isascii() and m.isascii() and d.isascii()):
        return None
    y, m, d = int(y), int(m), int(d)
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= 31:
        return None
    return datetime.date(y, m, min(d, calendar.monthrange(y, m)[1]))


def strict(text):
    day = lenient(text)
    return day if day is not None and day.day == int(text[8:]) else None


def expected_range(b, e):
    b, e = lenient(b), lenient(e)
    if b is None or e is None or b > e:
        return None
    last = b if b == e else e - datetime.timedelta(days=1)
    return [(b + datetime.timedelta(days=i)).isoformat() for i in range((last - b).days + 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(iso_like, iso_like), min_size=50, max_size=200))
def test_days_match_python_calendar(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(
        days.parse_day("a").alias("lenient"),
        days.parse_day_strict("a").alias("strict"),
        days.compare_days("a", "b").alias("after"),
        days.range_days("a", "b").cast("array<string>").alias("range"),
    ).collect()
    for (a, b), r in zip(pairs, rows):
        assert r["lenient"] == lenient(a), a
        assert r["strict"] == strict(a), a
        sa, sb = strict(a), strict(b)
        assert r["after"] == (None if sa is None or sb is None else sa > sb), (a, b)
        assert r["range"] == expected_range(a, b), (a, b)
