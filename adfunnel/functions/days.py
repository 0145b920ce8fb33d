"""Day strings: parse, clamp, shift, compare and expand ranges.

Two parsing modes exist because reload ranges and plain comparisons disagree
on what a day past month end means:

* ``parse_day`` (lenient): the text must have exactly the pattern's shape with
  a year from 0001, month 01-12 and day 01-31; a day past the month's end
  means the month's last day, so ``2024-02-30`` is ``2024-02-29``.
* ``parse_day_strict``: the same shape, and the day must exist.

Both give NULL instead of raising, so one bad value never fails a job.
Ranges follow the reload convention: the begin day alone when both ends are
equal, otherwise from begin up to but excluding end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
COMPACT = "yyyyMMdd"

# Per pattern: length, where the dashes sit, the month's first day as text,
# (start, length) of month and of day.
_LAYOUTS = {
    ISO: (10, (5, 8), lambda t: F.concat(F.substring(t, 1, 8), F.lit("01")), (6, 2), (9, 2)),
    COMPACT: (8, (), lambda t: F.concat(F.substring(t, 1, 6), F.lit("01")), (5, 2), (7, 2)),
}
_ASCII_DIGITS = "0123456789"

RANGE_OK = "ok"
RANGE_REVERSED = "reversed"
RANGE_UNPARSEABLE = "unparseable"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _layout(pattern: str):
    if pattern not in _LAYOUTS:
        raise ValueError(f"unsupported day pattern {pattern!r}; use {ISO!r} or {COMPACT!r}")
    return _LAYOUTS[pattern]


def _day_of_month(t: Column, pattern: str) -> Column:
    _, _, _, _, (ds, dl) = _layout(pattern)
    return F.substring(t, ds, dl).try_cast("int")


def _well_formed(t: Column, pattern: str) -> Column:
    """Exact shape, year from 0001, month 01-12 and day 01-31, checked on the text itself.

    The shape test deletes ASCII digits and expects only the separators to
    remain, which rejects spaces, signs and non-ASCII digits without a regex.
    """
    length, dashes, _, (ms, ml), _ = _layout(pattern)
    shape = (F.length(t) == length) & (F.translate(t, _ASCII_DIGITS, "") == F.lit("-" * len(dashes)))
    for pos in dashes:
        shape = shape & (F.substring(t, pos, 1) == F.lit("-"))
    return (
        shape
        & (F.substring(t, 1, 4) != F.lit("0000"))
        & F.substring(t, ms, ml).try_cast("int").between(1, 12)
        & _day_of_month(t, pattern).between(1, 31)
    )


def parse_day(text: Column | str, pattern: str = ISO) -> Column:
    """Lenient parse to DATE, clamping a day past month end to the last day.

    The text is checked field by field, the first of its month is parsed,
    then the day of month is added and capped at the month's last day. The
    result does not depend on the session's time-parser policy.
    """
    t = _as_column(text)
    _, _, first_text, _, _ = _layout(pattern)
    first = F.try_to_date(first_text(t), pattern)
    d = _day_of_month(t, pattern)
    return F.when(_well_formed(t, pattern), F.least(F.date_add(first, d - 1), F.last_day(first)))


def parse_day_strict(text: Column | str, pattern: str = ISO) -> Column:
    """Strict parse to DATE: exactly the pattern's shape and a day that exists.

    Checking the parsed day of month against the text keeps a lenient parser
    policy from rolling 2024-02-30 over into March.
    """
    t = _as_column(text)
    day = F.try_to_date(t, pattern)
    return F.when(_well_formed(t, pattern) & (F.dayofmonth(day) == _day_of_month(t, pattern)), day)


def format_day(day: Column, pattern: str = ISO) -> Column:
    """Print a DATE in ``pattern`` (year always four digits)."""
    if pattern == ISO:
        return day.cast("string")
    if pattern == COMPACT:
        return F.regexp_replace(day.cast("string"), "-", "")
    return F.date_format(day, pattern)


def normalize_day(text: Column | str, pattern: str = ISO) -> Column:
    """Reprint a day in the same pattern it was parsed with; NULL when unparseable."""
    return format_day(parse_day(text, pattern), pattern)


def shift_day(text: Column | str, n: int | Column, out_pattern: str = COMPACT) -> Column:
    """Strict ISO day plus ``n`` calendar days, printed in ``out_pattern``."""
    shifted = F.date_add(parse_day_strict(text, ISO), n if isinstance(n, Column) else F.lit(int(n)))
    return format_day(shifted, out_pattern)


def compare_days(a: Column | str, b: Column | str) -> Column:
    """True when strict ISO day ``a`` is later than ``b``; NULL if either is invalid."""
    return parse_day_strict(a, ISO) > parse_day_strict(b, ISO)


def range_status(begin: Column | str, end: Column | str) -> Column:
    """``ok``, ``reversed`` or ``unparseable`` for a lenient ISO day range."""
    b = parse_day(begin, ISO)
    e = parse_day(end, ISO)
    return (
        F.when(b.isNull() | e.isNull(), F.lit(RANGE_UNPARSEABLE))
        .when(b > e, F.lit(RANGE_REVERSED))
        .otherwise(F.lit(RANGE_OK))
    )


def range_days(begin: Column | str, end: Column | str, include_end: bool = False) -> Column:
    """The days a range reloads as ``array<date>``; NULL for a reversed or unparseable range.

    By default the end is excluded unless it equals the begin, so 5th..5th and
    5th..6th both give only the 5th. ``include_end=True`` makes it inclusive.
    """
    b = parse_day(begin, ISO)
    e = parse_day(end, ISO)
    last = e if include_end else F.greatest(b, F.date_sub(e, 1))
    return F.when(b <= e, F.sequence(b, last, F.expr("interval 1 day")))
