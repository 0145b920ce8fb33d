"""A small hand-built set of tables with the awkward rows the jobs must survive.

Every value here is made up for the tests: session and device ids, ID numbers,
phone numbers and payloads, including deliberately corrupted JSON.
"""

from __future__ import annotations

import datetime
import os

from adfunnel.schema import CUSTOMER_SCHEMA, FUNNEL_STAGE_SCHEMA, LOAD_REQUEST_SCHEMA, LOG_SCHEMA

ZERO_DEVICE = "00000000-0000-0000-0000-000000000000"
DAY1, DAY2, DAY3 = "2024-03-01", "2024-03-02", "2024-03-08"
T1 = 1709280000000  # 2024-03-01 08:00 UTC


def _target(idcard, extra=""):
    return ('{"idcard":"%s","area_code":"990001","longitude":"116.40","latitude":"39.9",'
            '"matter_id":"m01","model_code":"mc1","model_version":"v1","aid":"a1"%s}' % (idcard, extra))


LOG_ROWS = [
    # session s1: full funnel, clean
    ("s1", "00", "dev1", "1", "search", "ch01", '{"reason":"x"}', T1, DAY1),
    ("s1", "01", "dev1", "1", "search", "ch01", _target("990001199003070031"), T1 + 1000, DAY1),
    ("s1", "02", "dev1", "1", "search", "ch01", '{"bid_price":"1.5","slot":"s1"}', T1 + 2000, DAY1),
    ("s1", "03", "dev1", "1", "search", " CH01 ", '{"matter_id":"m01","slot":"s1"}', T1 + 3000, DAY1),
    ("s1", "04", "dev1", "1", "search", "ch01", '{"matter_id":"m01","x":"1","y":"2"}', T1 + 9000, DAY1),
    ("s1", "05", "dev1", "1", "search", "ch01", '{"page":"p"}', T1 + 10000, DAY1),
    ("s1", "06", "dev1", "1", "search", "ch01", '{"user_register":"138-0000-0001"}', T1 + 20000, DAY1),
    # exact repeat of a click row, and its re-delivery into the next day
    ("s1", "04", "dev1", "1", "search", "ch01", '{"matter_id":"m01","x":"1","y":"2"}', T1 + 9000, DAY1),
    ("s1", "04", "dev1", "1", "search", "ch01", '{"matter_id":"m01","x":"1","y":"2"}', T1 + 9000, DAY2),
    # session s2: check letter, single quotes, repeated key, unquoted number; no bid, no arrival
    ("s2", "01", "dev2", "2", "feed", "ch02", "{'idcard':'99000119851231002X','matter_id':'m02'}", T1, DAY1),
    ("s2", "01", "dev2", "2", "feed", "ch02", '{"idcard":"990001203001010011","idcard":"1","area_code":7}', T1, DAY1),
    ("s2", "03", "dev2", "2", "feed", "CH02", None, T1 + 5000, DAY1),
    ("s2", "04", "dev2", "2", "feed", "ch02", "not json", T1 + 4000, DAY1),
    ("s2", "06", "dev3", "2", "feed", "ch02", '{"user_register":"13800000001"}', T1 + 8000, DAY2),
    # session s3: malformed ID numbers, placeholder device, a key in other case
    ("s3", "01", ZERO_DEVICE, "3", None, None, _target("ID:99000119900307004"), T1, DAY1),
    ("s3", "01", ZERO_DEVICE, "3", None, None, _target("990001900307003"), T1 + 1, DAY1),
    ("s3", "01", ZERO_DEVICE, "3", None, None, '{"IDCARD":"990001199003070031"}', T1 + 2, DAY1),
    ("s3", "01", ZERO_DEVICE, "3", None, None, _target("９９０００１１９９００３０７００３１"), T1 + 3, DAY1),
    ("s3", "01", None, "3", None, None, _target("unknown"), None, DAY1),
    ("s3", "03", ZERO_DEVICE, "3", None, None, '{"matter_id":"m03"', T1 + 60000, DAY1),
    # session s4: bad codes, null status, seconds-based and null times, a late row
    ("s4", None, "dev4", "1", "search", "ch04", None, T1, DAY1),
    ("s4", "07", "dev4", "1", "search", "ch04", "{}", T1, DAY1),
    ("s4", " 04", "dev4", "1", "search", "ch04", "{}", T1, DAY1),
    ("s4", "4", "dev4", "1", "search", "ch04", "{}", T1 // 1000, DAY1),
    ("s4", "", "dev4", "1", "search", "ch04", "{}", None, DAY1),
    ("s4", "03", "dev4", "1", "search", "ch04", '{"ua":"%s"}' % ("x" * 1500), T1 - 86_400_000, DAY2),
    ("s4", "04", "dev4", "1", "search", "ch04", "[1,2]", T1 - 86_400_000 + 5, DAY2),
    # session s5: only later stages (an orphan), the same phone as s2 with dashes, device back a week later
    ("s5", "03", "dev1", "1", "video", "ch05", '{"matter_id":"m01"}', T1 + 7 * 86_400_000, DAY3),
    ("s5", "06", "dev1", "1", "video", "ch05", '{"user_register":"138-0000-0001 "}', T1 + 7 * 86_400_000 + 9, DAY3),
    ("s5", "06", "dev5", "1", "video", "ch05", '{"user_register":""}', T1 + 7 * 86_400_000 + 10, DAY3),
]

STAGES = [
    ("00", "non_target", 0, "Request seen but outside the audience"),
    ("01", "target_customer", 1, "Device matched the audience"),
    ("02", "bid", 2, "A bid was placed"),
    ("03", "exposure", 3, "The ad was shown"),
    ("04", "click", 4, "The ad was clicked"),
    ("05", "arrival", 5, "The landing page was reached"),
    ("06", "registration", 6, "The user registered"),
]

_AT = datetime.datetime(2024, 3, 5, 12, 0, 0)
REQUESTS = [
    (1, "customer", "2024-03-01", "2024-03-03", _AT),
    (2, " Click ", "2024-03-01", "2024-03-01", _AT),
    (3, "arrival", "2024-03-01", "2024-03-02", _AT),
    (4, None, "2024-03-01", "2024-03-02", _AT),
    (5, "exposure", "2024-03-09", "2024-03-01", _AT),
    (6, "registration", "20240301", "2024-03-09", _AT),
    (7, "registration", "2024-02-30", "2024-03-09", _AT + datetime.timedelta(hours=1)),
    (8, "registration", "2024-02-30", "2024-03-09", _AT + datetime.timedelta(hours=2)),
    (9, "customer", " 2024-03-01", "2024-03-02", _AT),
    (10, "click", "2024-04-31", "2024-05-01", _AT),
]

STORE = [
    ("s9", "01", "dev9", "1", "feed", "ch09", "990001199003070031", 33, 1, "990001", "1.0", "2.0",
     "m09", "mc9", "v9", "a9", T1 - 30 * 86_400_000, "2024-02-10"),
    ("s1", "01", "dev1", "1", "search", "ch01", "990001199003070031", 33, 1, "990001", "116.4", "39.9",
     "m01", "mc1", "v1", "a1", T1 + 1000, DAY1),
    ("s1", "01", "dev1", "1", "search", "ch01", "990001199003070031", 33, 1, "990001", "116.4", "39.9",
     "m01", "mc1", "v1", "a1", T1 + 1000, DAY1),
]


def write_built_tables(spark, root: str) -> str:
    os.makedirs(root, exist_ok=True)
    for name, rows, schema in (
        ("release_log", LOG_ROWS, LOG_SCHEMA),
        ("funnel_stage", STAGES, FUNNEL_STAGE_SCHEMA),
        ("load_request", REQUESTS, LOAD_REQUEST_SCHEMA),
        ("customer_store", STORE, CUSTOMER_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
