"""Aggregated floating results agree with the expected-result SQL to rounding error.

Sums of doubles depend on summation order, which differs between engines
and partitionings, so these are compared with a relative tolerance.
"""

import math

from contrail.plans import anomaly, anomaly_sql
from contrail.schemas import FEATURES
from tests.oracle import duck


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_standardize_features(spark, root):
    got = {r["feature"]: (r["feature_mean"], r["feature_stddev"]) for r in anomaly.standardize_features(spark, root).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(root).execute(anomaly_sql.STANDARDIZE_FEATURES).fetchall()}
    assert set(got) == {"velocity", "baro_altitude", "vertical_rate"} == set(want)
    for f in got:
        assert _close(got[f][0], want[f][0]) and _close(got[f][1], want[f][1])


def test_kmeans_evaluate(spark, root):
    rows = anomaly.kmeans_evaluate(spark, root).collect()
    want = duck(root).execute(anomaly_sql.KMEANS_EVALUATE).fetchall()
    assert len(rows) == 1 == len(want)
    assert _close(rows[0]["mean_squared_distance"], want[0][0])
    assert _close(rows[0]["davies_bouldin_index"], want[0][1])


def test_retrained_model_scores_every_row_near_its_cluster_mean(spark, root):
    scored = anomaly.anomaly_retrain(spark, root).toPandas()
    assert len(scored) == anomaly.feature_rows(spark, root).count()
    assert set(scored.centroid_id) == {1, 2, 3, 4, 5}
    features = scored[FEATURES]
    z = (features - features.mean()) / features.std()
    from_mean = ((z - z.groupby(scored.centroid_id).transform("mean")) ** 2).sum(axis=1) ** 0.5
    assert (from_mean - scored.anomaly_score).abs().max() < 0.1
    assert (scored.anomaly_score**2).mean() < 3
