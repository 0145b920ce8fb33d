"""Table schemas, stage codes and the four subject layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DAY_COL = "bdp_day"

# Columns every subject table copies unchanged from the log, in order.
BASE_COLUMNS = (
    "release_session",
    "release_status",
    "device_num",
    "device_type",
    "sources",
    "channels",
)

LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BASE_COLUMNS]
    + [
        T.StructField("exts", T.StringType()),
        T.StructField("ct", T.LongType()),
        T.StructField(DAY_COL, T.StringType()),
    ]
)
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Funnel stage codes, in funnel order.
NON_TARGET = "00"
TARGET_CUSTOMER = "01"
BID = "02"
EXPOSURE = "03"
CLICK = "04"
ARRIVAL = "05"
REGISTRATION = "06"
STAGE_CODES = (NON_TARGET, TARGET_CUSTOMER, BID, EXPOSURE, CLICK, ARRIVAL, REGISTRATION)

# Stage names used as labels and report column stems.
STAGE_NAMES = {
    "00": "non_target",
    "01": "target_customer",
    "02": "bid",
    "03": "exposure",
    "04": "click",
    "05": "arrival",
    "06": "registration",
}

# Payload keys flattened into the customer subject table, in column order.
CUSTOMER_PAYLOAD_KEYS = (
    "idcard",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
)
PHONE_KEY = "user_register"
PAYLOAD_KEYS = CUSTOMER_PAYLOAD_KEYS + (PHONE_KEY,)

CUSTOMER_COLUMNS = BASE_COLUMNS + (
    "idcard",
    "age",
    "gender",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
    "ct",
    DAY_COL,
)
EXPOSURE_COLUMNS = BASE_COLUMNS + ("ct", DAY_COL)
CLICK_COLUMNS = BASE_COLUMNS + ("ct", DAY_COL)
REGISTRATION_COLUMNS = ("phone",) + BASE_COLUMNS + ("ct", DAY_COL)

_INT_COLUMNS = {"age", "gender"}


def subject_schema(columns: tuple[str, ...]) -> T.StructType:
    fields = []
    for c in columns:
        if c == "ct":
            fields.append(T.StructField(c, T.LongType()))
        elif c in _INT_COLUMNS:
            fields.append(T.StructField(c, T.IntegerType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


CUSTOMER_SCHEMA = subject_schema(CUSTOMER_COLUMNS)

FUNNEL_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage_code", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_rank", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

LOAD_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("begin_day", T.StringType()),
        T.StructField("end_day", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Subject:
    """One subject table: the stage it keeps and the columns it writes, in order."""

    name: str
    stage: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return subject_schema(self.columns)


CUSTOMER = Subject("customer", TARGET_CUSTOMER, CUSTOMER_COLUMNS)
EXPOSURE_SUBJECT = Subject("exposure", EXPOSURE, EXPOSURE_COLUMNS)
CLICK_SUBJECT = Subject("click", CLICK, CLICK_COLUMNS)
REGISTRATION_SUBJECT = Subject("registration", REGISTRATION, REGISTRATION_COLUMNS)
SUBJECTS = {s.name: s for s in (CUSTOMER, EXPOSURE_SUBJECT, CLICK_SUBJECT, REGISTRATION_SUBJECT)}
