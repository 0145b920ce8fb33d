"""The four subject projections of the session log.

A subject is data (``adfunnel.schema.Subject``): the stage it keeps and the
columns it writes. One function serves all four. The stage filter sits below
the projection, so it reaches the Parquet scan as a pushed filter, and the
exposure and click subjects never read the payload column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.idcard import age, gender
from adfunnel.functions.payload import payload_map
from adfunnel.operators.stages import status_in, status_is
from adfunnel.schema import (
    CUSTOMER,
    CUSTOMER_PAYLOAD_KEYS,
    PHONE_KEY,
    REGISTRATION_SUBJECT,
    SUBJECTS,
    Subject,
)


def _customer_projection(df: DataFrame, as_of) -> DataFrame:
    parsed = df.withColumn("__payload", payload_map(F.col("exts")))
    fields: dict[str, Column] = {k: F.col("__payload")[k] for k in CUSTOMER_PAYLOAD_KEYS}
    with_fields = parsed.select(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in fields.items()])
    enriched = with_fields.withColumn("age", age("idcard", as_of)).withColumn("gender", gender("idcard"))
    return enriched.select(*CUSTOMER.columns)


def _registration_projection(df: DataFrame) -> DataFrame:
    phone = payload_map(F.col("exts"))[PHONE_KEY].alias("phone")
    return df.select(phone, *REGISTRATION_SUBJECT.columns[1:])


def project_subject(rows: DataFrame, subject: Subject, as_of=None) -> DataFrame:
    """Project log rows already of ``subject``'s stage into its columns, in order."""
    if subject.name == CUSTOMER.name:
        return _customer_projection(rows, as_of)
    if subject.name == REGISTRATION_SUBJECT.name:
        return _registration_projection(rows)
    return rows.select(*subject.columns)


def subject_rows(log: DataFrame, subject: Subject | str, as_of=None) -> DataFrame:
    """Every log row of the subject's stage, projected; repeats kept, nothing else dropped."""
    subject = SUBJECTS[subject] if isinstance(subject, str) else subject
    return project_subject(log.where(status_is(subject.stage)), subject, as_of)


def all_subject_rows(log: DataFrame, as_of=None) -> DataFrame:
    """Rows of the four subject stages, labelled, with the columns of all four tables; what a subject lacks is NULL."""
    customer, registration = status_is(CUSTOMER.stage), status_is(REGISTRATION_SUBJECT.stage)
    rows = log.where(status_in([s.stage for s in SUBJECTS.values()]))
    rows = rows.withColumn("__payload", F.when(customer | registration, payload_map(F.col("exts"))))
    payload = F.col("__payload")
    rows = rows.withColumns({k: F.when(customer, payload[k]) for k in CUSTOMER_PAYLOAD_KEYS})
    rows = rows.withColumns({
        "age": age("idcard", as_of), "gender": gender("idcard"), "phone": F.when(registration, payload[PHONE_KEY]),
        "subject": F.create_map(*[F.lit(x) for s in SUBJECTS.values() for x in (s.stage, s.name)])[F.col("release_status")],
    })
    return rows.select("subject", "phone", *CUSTOMER.columns)


def labelled_subject_rows(log: DataFrame) -> DataFrame:
    """Rows of all four subject stages with a ``subject`` label and the shared base columns."""
    label = F.lit(None).cast("string")
    for s in SUBJECTS.values():
        label = F.when(status_is(s.stage), F.lit(s.name)).otherwise(label)
    codes = [s.stage for s in SUBJECTS.values()]
    return log.where(status_in(codes)).select(
        label.alias("subject"),
        "release_session",
        "release_status",
        "device_num",
        "device_type",
        "sources",
        "channels",
        "ct",
        "bdp_day",
    )
