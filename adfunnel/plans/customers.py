"""Target-customer and registration reports: demographics, geography, creatives, models, users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.functions.idcard import age, age_band, gender
from adfunnel.functions.payload import payload_map
from adfunnel.functions.text import clean_channel, digits_only
from adfunnel.operators.fingerprint import row_fingerprint
from adfunnel.operators.funnel import session_flags
from adfunnel.operators.stages import status_is
from adfunnel.operators.subjects import subject_rows
from adfunnel.schema import CUSTOMER, CUSTOMER_COLUMNS
from adfunnel.sources.tables import read_customer_store, read_release_log

# A decimal number: optional minus sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def target_rows(log: DataFrame, keys: list[str], as_of=None, with_age: bool = False) -> DataFrame:
    """Rows of stage 01 with the requested payload fields (one parse per row)."""
    rows = log.where(status_is("01")).withColumn("__p", payload_map(F.col("exts")))
    cols = [F.col("__p")[k].alias(k) for k in keys]
    out = rows.select("release_session", "device_num", "bdp_day", "ct", *cols)
    if with_age:
        out = out.withColumn("age", age("idcard", as_of)).withColumn("gender", gender("idcard"))
    return out


def customer_age_gender_mix(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Target customers (distinct sessions) and rows per day, age band and gender."""
    rows = target_rows(read_release_log(spark, tables), ["idcard"], as_of, with_age=True)
    return (
        rows.select("bdp_day", age_band("age").alias("age_band"), "gender", "release_session")
        .groupBy("bdp_day", "age_band", "gender")
        .agg(F.countDistinct("release_session").alias("customers"), F.count(F.lit(1)).alias("rows"))
    )


def customer_area_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Target customers and their devices per day and area code."""
    rows = target_rows(read_release_log(spark, tables), ["area_code"])
    return rows.groupBy("bdp_day", "area_code").agg(
        F.countDistinct("release_session").alias("customers"), F.countDistinct("device_num").alias("devices")
    )


def customer_geo_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Target customers per one-degree longitude-latitude cell and day."""
    rows = target_rows(read_release_log(spark, tables), ["longitude", "latitude"])
    ok = F.col("longitude").rlike(DECIMAL_PATTERN) & F.col("latitude").rlike(DECIMAL_PATTERN)
    cells = rows.where(ok).select(
        "bdp_day",
        F.floor(F.col("longitude").try_cast("double")).try_cast("int").alias("lon_cell"),
        F.floor(F.col("latitude").try_cast("double")).try_cast("int").alias("lat_cell"),
        "release_session",
    )
    return cells.groupBy("bdp_day", "lon_cell", "lat_cell").agg(F.countDistinct("release_session").alias("customers"))


def invalid_idcards(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Target-customer rows whose ID number gives no usable age or gender, with the reason."""
    rows = target_rows(read_release_log(spark, tables), ["idcard"], as_of, with_age=True)
    reason = (
        F.when(F.col("idcard").isNull(), F.lit("missing"))
        .when(F.col("age").isNull(), F.lit("no_age"))
        .when(F.col("gender").isNull(), F.lit("no_gender"))
        .when(~F.col("age").between(0, 120), F.lit("age_out_of_range"))
    )
    return rows.select("release_session", "bdp_day", "idcard", "age", "gender", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def registrations_by_age_band(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Registered sessions by the age band and gender of their target-customer rows."""
    log = read_release_log(spark, tables)
    registered = log.where(status_is("06")).select("release_session").distinct()
    demo = (
        target_rows(log, ["idcard"], as_of, with_age=True)
        .groupBy("release_session")
        .agg(F.min("age").alias("age"), F.min("gender").alias("gender"))
    )
    return (
        registered.join(demo, "release_session", "left")
        .select(age_band("age").alias("age_band"), "gender")
        .groupBy("age_band", "gender")
        .agg(F.count(F.lit(1)).alias("registered"))
    )


def _creative_funnel(log: DataFrame, keys: list[str]) -> DataFrame:
    pairs = target_rows(log, keys).select("release_session", *keys).dropna(subset=keys).distinct()
    flags = session_flags(log, ["03", "04", "06"], ["exposed", "clicked", "registered"])
    joined = pairs.join(flags, "release_session", "left")

    def n(c: str):
        return F.count(F.when(F.col(c), F.lit(1)))

    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("targets"),
        n("exposed").alias("exposures"),
        n("clicked").alias("clicks"),
        n("registered").alias("registrations"),
    )


def matter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions targeted with each ad creative and how many were shown, clicked and registered."""
    return _creative_funnel(read_release_log(spark, tables), ["matter_id"])


def model_version_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions targeted by each model and version and how many were shown, clicked and registered."""
    return _creative_funnel(read_release_log(spark, tables), ["model_code", "model_version"])


def top_matters_by_clicks(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` creatives whose targeted sessions were clicked most, over the whole log."""
    log = read_release_log(spark, tables)
    pairs = target_rows(log, ["matter_id"]).select("release_session", "matter_id").dropna().distinct()
    clicked = log.where(status_is("04")).select("release_session").distinct()
    counts = (
        pairs.join(clicked, "release_session", "left_semi")
        .groupBy("matter_id")
        .agg(F.count(F.lit(1)).alias("clicked"))
    )
    # orderBy + limit plans as a per-partition top-k merged on one task: k rows, not the whole set.
    top = counts.orderBy(F.col("clicked").desc(), F.col("matter_id").asc()).limit(k)
    order = Window.orderBy(F.col("clicked").desc(), F.col("matter_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "matter_id", "clicked")


def customer_data_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Daily customer mart from the stored customer subject table.

    Per day, cleaned channel, age band and gender: distinct target sessions,
    distinct devices, and rows.
    """
    store = read_customer_store(spark, tables)
    keyed = store.select(
        "bdp_day",
        clean_channel("channels").alias("channel"),
        age_band("age").alias("age_band"),
        "gender",
        "release_session",
        "device_num",
    )
    return keyed.groupBy("bdp_day", "channel", "age_band", "gender").agg(
        F.countDistinct("release_session").alias("customers"),
        F.countDistinct("device_num").alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )


def customer_store_drift(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per day, stored customer rows against a rebuild from the log, as multiset differences."""
    stored = read_customer_store(spark, tables).select(*CUSTOMER_COLUMNS)
    rebuilt = subject_rows(read_release_log(spark, tables), CUSTOMER, as_of)
    tagged = stored.select("*", F.lit(1).alias("__s"), F.lit(0).alias("__r")).unionByName(
        rebuilt.select("*", F.lit(0).alias("__s"), F.lit(1).alias("__r"))
    )
    fp = row_fingerprint(CUSTOMER_COLUMNS)
    per_row = tagged.groupBy("bdp_day", fp.alias("fp")).agg(F.sum("__s").alias("s"), F.sum("__r").alias("r"))
    return per_row.groupBy("bdp_day").agg(
        F.sum("s").alias("stored_rows"),
        F.sum("r").alias("rebuilt_rows"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("only_stored"),
        F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("only_rebuilt"),
    )


def registration_phones(log: DataFrame) -> DataFrame:
    """Registration rows with the phone reduced to its ASCII digits; rows without digits dropped."""
    rows = log.where(status_is("06")).select(
        digits_only(payload_map(F.col("exts"))["user_register"]).alias("phone"),
        "release_session",
        "device_num",
        "ct",
        "bdp_day",
    )
    return rows.where(F.col("phone").isNotNull())


def repeat_registrations(spark: SparkSession, tables: str) -> DataFrame:
    """Phones registered in two or more sessions, with their devices and days."""
    rows = registration_phones(read_release_log(spark, tables))
    return (
        rows.groupBy("phone")
        .agg(
            F.countDistinct("release_session").alias("sessions"),
            F.countDistinct("device_num").alias("devices"),
            F.countDistinct("bdp_day").alias("days"),
        )
        .where(F.col("sessions") >= 2)
    )
