"""Estimates against exact answers, the session sample's laws, clusters and the click model."""

import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adfunnel.plans import approx, identity, model, sessions
from adfunnel.schema import LOG_SCHEMA
from adfunnel.sources.tables import read_release_log


def test_distinct_devices_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_devices(spark, sf001).collect()}
    log = read_release_log(spark, sf001).where(F.col("release_status").isin(*[f"0{i}" for i in range(7)]))
    exact = {(r[0], r[1]): r[2] for r in log.groupBy("bdp_day", "release_status")
             .agg(F.countDistinct("device_num")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_click_time_quantiles_rank_error(spark, sf001):
    delays = approx.click_delays(read_release_log(spark, sf001))
    by_channel = {}
    for r in delays.collect():
        by_channel.setdefault(r["channel"], []).append(r["ms_to_click"])
    got = approx.approx_click_time_quantiles(spark, sf001).collect()
    assert len(got) == len(by_channel)
    for r in got:
        values = sorted(by_channel[r["channel"]])
        n = len(values)
        assert r["sessions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r["channel"], q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_heavy_devices_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in approx.approx_heavy_devices(spark, sf001).collect()}
    log = read_release_log(spark, sf001)
    totals = {r[0]: r[1] for r in log.groupBy("bdp_day").count().collect()}
    per = log.where(F.col("device_num").isNotNull()).groupBy("bdp_day", "device_num").count().collect()
    for day, dev, n in per:
        share = n / totals[day]
        if share >= 0.01:
            assert (day, dev) in got
            assert abs(got[(day, dev)] - share) <= 0.1 * share
        if share < 0.005:
            assert (day, dev) not in got


def test_heavy_devices_among_more_devices_than_the_sketch_holds(spark, tmp_path):
    """20,000 devices with one row each, nulls, and three devices around the listed shares."""
    shares = {"most": 0.3, "listed": 0.01, "below": 0.0049}
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("device_num"))
    for device, share in [*shares.items(), (None, 0.2)]:
        rows = rows.union(spark.range(int(share * 41_250)).select(F.lit(device).cast("string")))
    total = rows.count()
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA if f.name not in ("device_num", "bdp_day")]
    rows.select("*", *blank, F.lit("2024-03-01").alias("bdp_day")).write.parquet(f"{tmp_path}/release_log.parquet")
    got = {r.device_num: r.share_est for r in approx.approx_heavy_devices(spark, str(tmp_path)).collect()}
    assert set(got) == {"most", "listed"}
    for device, share in got.items():
        exact = int(shares[device] * 41_250) / total
        assert abs(share - exact) <= 0.1 * exact


def test_session_sample_laws(spark, sf001):
    log = read_release_log(spark, sf001)
    a = sessions.session_sample(spark, sf001, 0.2, seed=11)
    b = sessions.session_sample(spark, sf001, 0.2, seed=11)
    c = sessions.session_sample(spark, sf001, 0.2, seed=12)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    assert rows_a != sorted(map(str, c.collect()))
    chosen = a.select("release_session").distinct()
    whole = log.join(chosen, "release_session", "left_semi")
    assert whole.count() == a.count()
    n = log.select("release_session").distinct().count()
    k = chosen.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def union_find_clusters(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, i in links:
        a, b = find(("d", d)), find(("i", i))
        if a != b:
            parent[a] = b
    members = {}
    for d, i in links:
        members.setdefault(find(("d", d)), set()).update({("d", d), ("i", i)})
    out = {}
    for m in members.values():
        devices = sorted(x[1] for x in m if x[0] == "d")
        for d in devices:
            out[d] = (devices[0], len(devices), sum(1 for x in m if x[0] == "i"))
    return out


def test_identity_clusters_match_union_find(spark, odd):
    links = [tuple(r) for r in identity.identity_links(read_release_log(spark, odd)).collect()]
    got = {r[0]: tuple(r[1:]) for r in identity.device_identity_clusters(spark, odd).collect()}
    assert got == union_find_clusters(links)


def test_identity_chain(spark):
    # Made-up IDs: d1-A-d2-B-d3 is one chain, d9-C alone.
    links = spark.createDataFrame(
        [("d3", "B"), ("d2", "B"), ("d2", "A"), ("d1", "A"), ("d9", "C")], "device_num string, idcard string"
    )
    got = {r[0]: tuple(r[1:]) for r in identity.identity_clusters_of(links).collect()}
    assert got == {"d1": ("d1", 3, 2), "d2": ("d1", 3, 2), "d3": ("d1", 3, 2), "d9": ("d9", 1, 1)}


def test_click_model_ranks_held_out_sessions(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    tables = os.path.join(data_root, "sf0.1")
    features = model.session_features(read_release_log(spark, tables))
    _, scored = model.score_sessions(features, "2024-03-24")
    scored = scored.persist()
    if scored.where("label = 1").count() < 1000:
        pytest.skip("too few clicked sessions to judge ranking quality")
    assert scored.where("p_click < 0 or p_click > 1 or p_click is null").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_click", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_click_model_scores_after_another_query_was_observed(spark):
    seen = Observation()
    assert spark.range(3).observe(seen, F.count("*").alias("n")).count() == 3 and seen.get == {"n": 3}
    # Made-up sessions: those of one channel are clicked.
    rows = [(str(i), f"2024-03-0{1 + i % 2}", float(i % 3 == 0), "a" if i % 3 == 0 else "b") for i in range(60)]
    features = spark.createDataFrame(rows, "release_session string, exposed_day string, label double, channel string")
    features = features.withColumns({c: F.lit("none") for c in model.CATEGORICAL if c != "channel"})
    features = features.withColumns({c: F.lit(0.0) for c in model.NUMERIC})
    _, scored = model.score_sessions(features, "2024-03-02")
    got = scored.collect()
    assert len(got) == 30 and all((r.p_click > 0.5) == (r.label == 1) for r in got)


def test_identity_long_chain_converges(spark):
    # Made-up IDs: 400 devices chained d000-i000-d001-i001-...; plain propagation would need ~400 rounds.
    n = 400
    edges = [(f"d{k:03d}", f"i{k:03d}") for k in range(n)] + [(f"d{k + 1:03d}", f"i{k:03d}") for k in range(n - 1)]
    links = spark.createDataFrame(edges, "device_num string, idcard string")
    got = {tuple(r[1:]) for r in identity.identity_clusters_of(links).collect()}
    assert got == {("d000", n, n)}
