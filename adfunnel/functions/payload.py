"""The JSON payload in ``exts``.

One ``from_json`` into ``map<string,string>`` parses each payload once; every
field is then a map lookup. The parser accepts single-quoted JSON, reprints
unquoted numbers in their shortest form (``116.40`` gives ``116.4``), keeps a
repeated key as two entries (a lookup returns the first one), and yields NULL
for null, truncated or non-object text. Keys are case-sensitive. These are the
same answers ``get_json_object`` gives key by key, at one parse instead of one
per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_MAP_TYPE = "map<string,string>"


def payload_map(exts: Column | str = "exts") -> Column:
    """The payload as a string map; NULL when it is not a readable JSON object."""
    return F.from_json(exts, PAYLOAD_MAP_TYPE)


def payload_readable(exts: Column | str = "exts") -> Column:
    """True when the payload is a JSON object (single quotes accepted)."""
    return payload_map(exts).isNotNull()


def payload_field(payload: Column, key: str) -> Column:
    """Text of a top-level key of a parsed payload; NULL when absent or null."""
    return payload[key]


def with_payload_fields(
    df: DataFrame,
    keys: Iterable[str],
    exts: str = "exts",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Add one string column per payload key, parsing each payload once."""
    names = names or {}
    parsed = df.withColumn("__payload", payload_map(F.col(exts)))
    fields = [payload_field(F.col("__payload"), k).alias(names.get(k, k)) for k in keys]
    return parsed.select("*", *fields).drop("__payload")
