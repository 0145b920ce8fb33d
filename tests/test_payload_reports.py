"""Payload-based reports against brute-force Python over the collected odd log.

Payload fields are read key by key with ``get_json_object`` (a different
parse from the jobs' single map parse); ages, bands and counts are computed
in plain Python.
"""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel.plans import customers
from adfunnel.schema import LOG_COLUMNS
from adfunnel.sources.tables import read_release_log
from compare import normalise_rows

AS_OF_YEAR = 2024
AS_OF = "2024-06-30"
KEYS = ("idcard", "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
        "user_register")


@pytest.fixture(scope="module", params=["odd", "built"])
def odd(request):
    """Runs every test here on the given odd tables and on the hand-built ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, odd):
    log = read_release_log(spark, odd)
    fields = [F.get_json_object("exts", f"$.{k}").alias(k) for k in KEYS]
    keys = F.json_object_keys("exts").alias("keys")
    return [r.asDict() for r in log.select(*LOG_COLUMNS, *fields, keys).collect()]


def age_gender(idcard):
    m10 = re.search(r"[0-9]{10,}", idcard) if idcard is not None else None
    m17 = re.search(r"[0-9]{17,}", idcard) if idcard is not None else None
    age = AS_OF_YEAR - int(m10.group(0)[6:10]) if m10 else None
    gender = int(m17.group(0)[16]) % 2 if m17 else None
    return age, gender


def band(age):
    if age is None:
        return None
    for label, lo, hi in (("0-17", 0, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
                          ("45-54", 45, 54), ("55-120", 55, 120)):
        if lo <= age <= hi:
            return label
    return "invalid"


def rows_of(df):
    return normalise_rows(tuple(r) for r in df.collect())


def test_age_gender_mix(spark, odd, rows):
    sessions, counts = defaultdict(set), Counter()
    for r in rows:
        if r["release_status"] == "01":
            age, gender = age_gender(r["idcard"])
            k = (r["bdp_day"], band(age), gender)
            sessions[k].add(r["release_session"])
            counts[k] += 1
    want = [(*k, len(sessions[k]), counts[k]) for k in counts]
    assert rows_of(customers.customer_age_gender_mix(spark, odd, AS_OF)) == normalise_rows(want)


def test_area_counts(spark, odd, rows):
    sessions, devices = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["release_status"] == "01":
            k = (r["bdp_day"], r["area_code"])
            sessions[k].add(r["release_session"])
            if r["device_num"] is not None:
                devices[k].add(r["device_num"])
    want = [(*k, len(v), len(devices[k])) for k, v in sessions.items()]
    assert rows_of(customers.customer_area_counts(spark, odd)) == normalise_rows(want)


def test_geo_grid(spark, odd, rows):
    num = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
    cells = defaultdict(set)
    for r in rows:
        lon, lat = r["longitude"], r["latitude"]
        if r["release_status"] == "01" and lon and lat and num.match(lon) and num.match(lat):
            cells[(r["bdp_day"], math.floor(float(lon)), math.floor(float(lat)))].add(r["release_session"])
    want = [(*k, len(v)) for k, v in cells.items()]
    assert rows_of(customers.customer_geo_grid(spark, odd)) == normalise_rows(want)


def test_invalid_idcards(spark, odd, rows):
    want = []
    for r in rows:
        if r["release_status"] != "01":
            continue
        age, gender = age_gender(r["idcard"])
        reason = ("missing" if r["idcard"] is None else "no_age" if age is None else "no_gender" if gender is None
                  else "age_out_of_range" if not 0 <= age <= 120 else None)
        if reason:
            want.append((r["release_session"], r["bdp_day"], r["idcard"], age, gender, reason))
    assert rows_of(customers.invalid_idcards(spark, odd, AS_OF)) == normalise_rows(want)


def test_registrations_by_age_band(spark, odd, rows):
    registered = {r["release_session"] for r in rows if r["release_status"] == "06"}
    ages, genders = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["release_status"] == "01":
            age, gender = age_gender(r["idcard"])
            if age is not None:
                ages[r["release_session"]].append(age)
            if gender is not None:
                genders[r["release_session"]].append(gender)
    want = Counter()
    for s in registered:
        age = min(ages[s]) if ages[s] else None
        gender = min(genders[s]) if genders[s] else None
        want[(band(age), gender)] += 1
    assert rows_of(customers.registrations_by_age_band(spark, odd, AS_OF)) == normalise_rows(
        [(*k, v) for k, v in want.items()])


def session_codes(rows):
    codes = defaultdict(set)
    for r in rows:
        codes[r["release_session"]].add(r["release_status"])
    return codes


@pytest.mark.parametrize("keys", [("matter_id",), ("model_code", "model_version")])
def test_creative_funnels(spark, odd, rows, keys):
    codes = session_codes(rows)
    members = defaultdict(set)
    for r in rows:
        if r["release_status"] == "01" and all(r[k] is not None for k in keys):
            members[tuple(r[k] for k in keys)].add(r["release_session"])
    want = [(*k, len(s), sum("03" in codes[x] for x in s), sum("04" in codes[x] for x in s),
             sum("06" in codes[x] for x in s)) for k, s in members.items()]
    job = customers.matter_funnel if keys == ("matter_id",) else customers.model_version_funnel
    assert rows_of(job(spark, odd)) == normalise_rows(want)


def test_top_matters(spark, odd, rows):
    codes = session_codes(rows)
    members = defaultdict(set)
    for r in rows:
        if r["release_status"] == "01" and r["matter_id"] is not None:
            members[r["matter_id"]].add(r["release_session"])
    clicked = {m: sum("04" in codes[s] for s in ss) for m, ss in members.items()}
    ranked = sorted(((m, c) for m, c in clicked.items() if c > 0), key=lambda x: (-x[1], x[0]))[:20]
    want = [(i + 1, m, c) for i, (m, c) in enumerate(ranked)]
    assert [tuple(r) for r in customers.top_matters_by_clicks(spark, odd).orderBy("rank").collect()] == want


def test_repeat_registrations(spark, odd, rows):
    sessions, devices, days = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        if r["release_status"] == "06" and r["user_register"] is not None:
            phone = re.sub(r"[^0-9]", "", r["user_register"])
            if phone:
                sessions[phone].add(r["release_session"])
                days[phone].add(r["bdp_day"])
                if r["device_num"] is not None:
                    devices[phone].add(r["device_num"])
    want = [(p, len(s), len(devices[p]), len(days[p])) for p, s in sessions.items() if len(s) >= 2]
    assert rows_of(customers.repeat_registrations(spark, odd)) == normalise_rows(want)


def test_subject_load_preview(spark, odd, rows):
    from adfunnel.plans.loads import subject_load_preview

    names = {"01": "customer", "03": "exposure", "04": "click", "06": "registration"}
    sessions, counts, missing = defaultdict(set), Counter(), Counter()
    for r in rows:
        code = r["release_status"]
        if code in names:
            k = (names[code], r["bdp_day"])
            sessions[k].add(r["release_session"])
            counts[k] += 1
            key = {"01": "idcard", "06": "user_register"}.get(code)
            missing[k] += int(key is not None and r[key] is None)
    want = [(*k, n, len(sessions[k]), missing[k]) for k, n in counts.items()]
    assert rows_of(subject_load_preview(spark, odd)) == normalise_rows(want)
