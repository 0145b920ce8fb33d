"""Identity clusters: devices joined transitively through shared national ID numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.payload import payload_map
from adfunnel.functions.text import only_zeros_and_dashes
from adfunnel.operators.components import bipartite_components
from adfunnel.operators.stages import status_is
from adfunnel.sources.tables import read_release_log

# A complete 18-character ID: 17 ASCII digits and a check digit or X.
FULL_ID_PATTERN = "^[0-9]{17}[0-9X]\\z"


def identity_links(log: DataFrame) -> DataFrame:
    """(device_num, idcard) pairs from target-customer rows with a real device and a full ID."""
    rows = log.where(status_is("01") & F.col("device_num").isNotNull() & ~only_zeros_and_dashes("device_num"))
    pairs = rows.select("device_num", payload_map(F.col("exts"))["idcard"].alias("idcard"))
    return pairs.where(F.col("idcard").rlike(FULL_ID_PATTERN)).distinct()


def identity_clusters_of(links: DataFrame) -> DataFrame:
    devices, ids = bipartite_components(links, "device_num", "idcard")
    device_counts = devices.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    id_counts = ids.groupBy("label").agg(F.count(F.lit(1)).alias("idcards"))
    return (
        devices.join(device_counts, "label")
        .join(id_counts, "label")
        .select(F.col("node").alias("device_num"), F.col("label").alias("cluster_id"), "devices", "idcards")
    )


def device_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each linked device with its cluster id (smallest device) and the cluster's sizes."""
    return identity_clusters_of(identity_links(read_release_log(spark, tables)))
