"""Click propensity: learn which exposed sessions get clicked, score later ones.

Features are built per session with one aggregation over rows of the stages
up to exposure (codes 00 to 03) only, so nothing observed at or after the
click leaks into them. A Spark ML pipeline (index, one-hot, logistic
regression) is fitted on sessions first exposed before ``split_day`` and
applied to sessions first exposed on or after it; training and scoring both
run distributed.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.clock import MS_PER_DAY, MS_PER_HOUR
from adfunnel.functions.idcard import age, age_band, gender
from adfunnel.functions.payload import payload_map
from adfunnel.functions.text import clean_channel
from adfunnel.operators.components import require_checkpoint_dir
from adfunnel.operators.stages import status_in, status_is
from adfunnel.sources.tables import read_release_log

CATEGORICAL = ("device_type", "sources", "channel", "matter_id", "slot", "model_code", "gender_c", "age_band_c",
               "exposure_hour")
NUMERIC = ("bid_price", "bids", "exposures", "targets", "non_targets")


def session_features(log: DataFrame, as_of=None) -> DataFrame:
    """One row per exposed session: first exposure day, click label and pre-click features."""
    early = log.where(status_in(["00", "01", "02", "03"]))
    p = payload_map(F.col("exts"))
    is03, is02, is01 = status_is("03"), status_is("02"), status_is("01")
    exposure = F.when(is03, F.struct(F.col("ct").alias("ct"), p["matter_id"].alias("matter_id"),
                                     p["slot"].alias("slot")))
    feats = early.groupBy("release_session").agg(
        F.min(F.when(is03, F.col("bdp_day"))).alias("exposed_day"),
        F.min(exposure).alias("__exp"),
        F.max("device_type").alias("device_type"),
        F.max("sources").alias("sources"),
        F.max(clean_channel("channels")).alias("channel"),
        F.max(F.when(is02, p["bid_price"].try_cast("double"))).alias("bid_price"),
        F.count(F.when(is02, F.lit(1))).alias("bids"),
        F.count(F.when(is03, F.lit(1))).alias("exposures"),
        F.count(F.when(is01, F.lit(1))).alias("targets"),
        F.count(F.when(status_is("00"), F.lit(1))).alias("non_targets"),
        F.min(F.when(is01, p["idcard"])).alias("__idcard"),
        F.max(F.when(is01, p["model_code"])).alias("model_code"),
    )
    labels = log.where(status_is("04")).select("release_session").distinct().withColumn("clicked", F.lit(1.0))
    age_c = age(F.col("__idcard"), as_of)
    return (
        feats.where(F.col("exposed_day").isNotNull())
        .join(labels, "release_session", "left")
        .select(
            "release_session",
            "exposed_day",
            F.coalesce("clicked", F.lit(0.0)).alias("label"),
            *[c for c in ("device_type", "sources", "channel", "model_code")],
            F.col("__exp.matter_id").alias("matter_id"),
            F.col("__exp.slot").alias("slot"),
            F.coalesce(gender(F.col("__idcard")).cast("string"), F.lit("none")).alias("gender_c"),
            F.coalesce(age_band(age_c), F.lit("none")).alias("age_band_c"),
            F.coalesce("bid_price", F.lit(0.0)).alias("bid_price"),
            F.col("bids").cast("double"),
            F.col("exposures").cast("double"),
            F.col("targets").cast("double"),
            F.col("non_targets").cast("double"),
            F.coalesce(F.floor(F.pmod(F.col("__exp.ct"), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"),
                       F.lit("none")).alias("exposure_hour"),
        )
        .fillna("none", subset=[c for c in CATEGORICAL])
    )


def propensity_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    # Elastic net: the L1 part drops one-hot categories that carry no signal.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.003,
                            elasticNetParam=0.5)
    return Pipeline(stages=idx + [ohe, vec, lr])


def without_summary(model: PipelineModel, folder: str) -> PipelineModel:
    """The fitted pipeline with its regression saved to ``folder`` and loaded again.

    A freshly fitted regression holds a training summary and, in it, the session. Spark can't
    send that to executors once the session has observed any other query's metrics.
    """
    path = f"{folder.rstrip('/')}/click-model-{uuid.uuid4().hex[:12]}"
    model.stages[-1].save(path)
    return PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(path)])


def score_sessions(features: DataFrame, split_day: str):
    """Fit on sessions exposed before ``split_day``; score the rest. Returns (model, scored frame)."""
    train = features.where(F.col("exposed_day") < F.lit(split_day))
    test = features.where(F.col("exposed_day") >= F.lit(split_day))
    folder = require_checkpoint_dir(features.sparkSession)
    model = without_summary(propensity_pipeline().fit(train), folder)
    scored = model.transform(test).select(
        "release_session", "label", vector_to_array("probability")[1].alias("p_click")
    )
    return model, scored


def click_propensity_model(spark: SparkSession, tables: str, split_day: str = "2024-03-24") -> DataFrame:
    """A click probability for every session exposed on or after ``split_day``."""
    features = session_features(read_release_log(spark, tables)).persist()
    try:
        model, _ = score_sessions(features, split_day)
    finally:
        features.unpersist()
    scoring = session_features(read_release_log(spark, tables)).where(F.col("exposed_day") >= F.lit(split_day))
    return model.transform(scoring).select("release_session", vector_to_array("probability")[1].alias("p_click"))
