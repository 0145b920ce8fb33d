"""Birth year, age and gender from a national ID number.

The ID is not validated. The birth year is digits 7-10 of the first run of at
least 10 ASCII digits, the gender digit is the 17th digit of the first run of
at least 17; both patterns are unanchored, so prefixes such as ``ID:`` are
skipped, and a 15-digit old-form number yields a nonsense year and no gender.
A value without such a run gives NULL instead of failing the row, with ANSI
mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: [0-9] is ASCII only, so full-width digits never match.
BIRTH_YEAR_PATTERN = "[0-9]{6}([0-9]{4})"
GENDER_DIGIT_PATTERN = "[0-9]{16}([0-9])"

# Age bands of the customer data mart: (label, lowest age, highest age).
AGE_BANDS = (
    ("0-17", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-120", 55, 120),
)


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_year(idcard: Column | str) -> Column:
    return F.regexp_extract(_as_column(idcard), BIRTH_YEAR_PATTERN, 1).try_cast("int")


def as_of_year(as_of=None) -> Column:
    """Calendar year of ``as_of`` (a date, an ISO string or a Column); today when None."""
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, Column):
        return F.year(as_of)
    return F.year(F.lit(str(as_of)).cast("date"))


def age(idcard: Column | str, as_of=None) -> Column:
    """Year of ``as_of`` minus the birth year; the birthday itself is ignored."""
    return (as_of_year(as_of) - birth_year(idcard)).cast("int")


def gender(idcard: Column | str) -> Column:
    """1 when the 17th digit is odd, 0 when even, NULL without 17 digits."""
    return (F.regexp_extract(_as_column(idcard), GENDER_DIGIT_PATTERN, 1).try_cast("int") % 2).cast("int")


def age_band(age_col: Column | str) -> Column:
    a = _as_column(age_col)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for label, lo, hi in AGE_BANDS:
        expr = expr.when(a.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("invalid"))
