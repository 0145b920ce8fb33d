"""Event-time helpers over ``ct`` (epoch milliseconds).

Days and hours are computed with integer arithmetic in UTC, so results do not
depend on the session time zone. A ``ct`` stored in seconds simply lands in 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ct_date(ct: Column | str = "ct") -> Column:
    """UTC calendar date of an epoch-millisecond time; null if no calendar reaches that far."""
    return F.date_from_unix_date(F.floor(_as_column(ct) / MS_PER_DAY).try_cast("int"))


def ct_day(ct: Column | str = "ct") -> Column:
    """UTC day of ``ct`` printed yyyy-MM-dd."""
    return ct_date(ct).cast("string")


def hour_of_day(ct: Column | str = "ct") -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.floor(F.pmod(_as_column(ct), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def event_hour(ct: Column | str = "ct") -> Column:
    """UTC hour of ``ct`` printed ``yyyy-MM-dd HH``."""
    return F.concat(ct_day(ct), F.lit(" "), F.lpad(hour_of_day(ct).cast("string"), 2, "0"))
