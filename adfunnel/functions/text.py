"""Small text normalisers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_channel(channels: Column | str = "channels") -> Column:
    """Channel with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(_as_column(channels), r"^\s+|\s+$", ""))


def digits_only(c: Column | str) -> Column:
    """Only the ASCII digits of a value; NULL when none remain."""
    d = F.regexp_replace(_as_column(c), "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def only_zeros_and_dashes(c: Column | str) -> Column:
    """True for placeholder ids such as 00000000-0000-0000-0000-000000000000."""
    return _as_column(c).rlike(r"^[0-]*\z")
