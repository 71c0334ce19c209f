"""Learners, k-means and SIR fits checked by held-out accuracy and brute force.

These jobs have no exact expected rows: models are checked on held-out rows
of planted relations, clusterings and fits against properties computed
independently with NumPy.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from epiframe.operators import hotspots
from epiframe.operators.indicators import MODEL_FEATURES
from epiframe.operators.reports import CLUSTER_MEASURES


def _planted_frame(spark, n, seed):
    # Made-up feature rows for the test; the target is a planted function of two features.
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1000, size=(n, len(MODEL_FEATURES)))
    confirmed = x[:, MODEL_FEATURES.index("confirmed")]
    new_cases = x[:, MODEL_FEATURES.index("new_cases")]
    target = np.round(1.05 * confirmed + 3.0 * new_cases).astype(np.int64)
    rt = x[:, MODEL_FEATURES.index("rt_proxy")]
    label = np.digitize(rt, [250, 500, 750]).astype(np.int32)
    rows = [(f"E{i % 7}", int(t), int(lab), *map(float, r))
            for i, (t, lab, r) in enumerate(zip(target, label, x))]
    schema = ("entity string, target_7d long, risk_label int, "
              + ", ".join(f"{f} double" for f in MODEL_FEATURES))
    return spark.createDataFrame(rows, schema)


def _r2(df):
    row = df.agg(F.avg((F.col("target_7d") - F.col("prediction")) ** 2).alias("mse"),
                 F.var_pop("target_7d").alias("var")).first()
    return 1 - row.mse / row.var


def test_kmeans_assignment_is_a_nearest_mean_partition(spark):
    # Made-up profiles for the test: three loose groups and some spread.
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 5, size=(3, len(CLUSTER_MEASURES)))
    points = np.vstack([c + rng.normal(0, 1.5, size=(15, len(CLUSTER_MEASURES))) for c in centres])
    rows = [(f"P{i}", *map(float, p)) for i, p in enumerate(points)]
    profiles = spark.createDataFrame(
        rows, "entity string, " + ", ".join(f"{c} double" for c in CLUSTER_MEASURES))
    clusters, cost = hotspots.hotspot_clusters(profiles, n_clusters=4, starts=4)
    got = {r.entity: r.cluster for r in clusters.collect()}
    assert len(got) == len(points)
    # Standardize with the population deviation, as the job does.
    z = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([got[f"P{i}"] for i in range(len(points))])
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([z[labels == c].mean(axis=0) for c in range(4)])
    dist = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert cost == pytest.approx(own.sum(), rel=1e-6)


def _peaks_by_definition(x, prominence, distance):
    """The peak rule written directly from its definition, without shortcuts."""
    n = len(x)
    tops = []
    i = 1
    while i < n - 1:
        j = i
        while j + 1 < n and x[j + 1] == x[i]:
            j += 1
        if x[i - 1] < x[i] and j + 1 < n and x[j + 1] < x[i]:
            tops.append((i + j) // 2)
        i = j + 1
    kept = []
    for p in sorted(tops, key=lambda p: (-x[p], p)):
        # A peak survives unless a higher (or earlier equal) kept peak is too close.
        if all(abs(p - k) >= distance for k in kept):
            kept.append(p)
    out = []
    for p in sorted(kept):
        left = p
        while left - 1 >= 0 and x[left - 1] <= x[p]:
            left -= 1
        right = p
        while right + 1 < n and x[right + 1] <= x[p]:
            right += 1
        prom = x[p] - max(min(x[left:p + 1]), min(x[p:right + 1]))
        if prom >= prominence:
            out.append((p, prom))
    return out
