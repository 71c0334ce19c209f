"""Jobs around fitted models, clusters and transmission rates: what must hold whatever the fit."""

import datetime as dt
import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from epiframe.operators import hotspots, reports
from epiframe.operators.indicators import MODEL_FEATURES
from epiframe.plans import jobs, panels

START = dt.date(2021, 1, 1)


@pytest.fixture
def small_models(monkeypatch):
    """The jobs with a few shallow trees."""
    monkeypatch.setattr(jobs, "forest_model", partial(jobs.forest_model, num_trees=4, max_depth=4))
    monkeypatch.setattr(jobs, "boosted_model", partial(jobs.boosted_model, rounds=3))


@pytest.fixture
def data(data_root):
    return f"{data_root}/sf0.001"


def test_feature_importance_ranks_all_impurity(spark, data, small_models):
    rows = jobs.feature_importance(spark, data).orderBy("rank").collect()
    values = [r.importance for r in rows]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and values == sorted(values, reverse=True)
    assert sum(values) == pytest.approx(1, abs=.05) and {r.feature for r in rows} <= set(MODEL_FEATURES)
    assert all(r.band == ("high" if r.importance > .2 else "medium" if r.importance > .05 else "low") for r in rows)


def test_forecast_job_stays_within_training_targets(spark, data, small_models):
    rows = jobs.forecast_job(spark, data).collect()
    low, high = jobs.regression_split(spark, data).where("split = 'train'").agg(F.min("target_7d"), F.max("target_7d")).first()
    latest = {r.entity: r for r in jobs.latest_feature_rows(spark, data).collect()}
    assert {r.entity for r in rows} == set(latest)
    for r in rows:
        assert (r.last_date, r.last_confirmed) == (latest[r.entity].date, latest[r.entity].confirmed)
        assert r.horizon_date == r.last_date + dt.timedelta(days=28)
        assert low - 1e-6 <= r.lower <= r.median <= r.upper <= high + 1e-6
        assert r.pct_change == pytest.approx(100 * (r.median - r.last_confirmed) / (r.last_confirmed + 1))


def test_score_latest_job_scores_each_country_once(spark, data, small_models):
    rows = jobs.score_latest_job(spark, data).collect()
    assert sorted(r.entity for r in rows) == sorted(r.entity for r in jobs.latest_feature_rows(spark, data).collect())
    for r in rows:
        assert r.risk_score == pytest.approx(min(max((r.predicted_7d_cases + 1) / (r.confirmed + 1), .8), 5))
        assert r.risk_label_text == ["Low", "Medium", "High", "Critical"][int(r.risk_class)]


class Total:
    """Predicts a fixed sum of inputs, so that noise in any of them shows."""

    def transform(self, df):
        return df.withColumn("prediction", F.col("confirmed") + F.col("stringency_index"))


def test_elbow_falls_and_ends_at_zero_for_as_many_clusters_as_rows(table_of):
    columns = reports.CLUSTER_MEASURES
    rng = np.random.default_rng(1)
    profiles = table_of([(str(i), *map(float, rng.normal(size=len(columns)))) for i in range(6)],
                        "entity string, " + ", ".join(f"{c} double" for c in columns))
    cost = {r.k: r.cost for r in hotspots.elbow_curve(profiles, range(2, 9), starts=4).collect()}
    assert sorted(cost) == [2, 3, 4, 5, 6] and cost[6] == pytest.approx(0, abs=1e-9)
    assert all(cost[k] > cost[k + 1] for k in range(2, 6)) and cost[2] < 6 * len(columns)


def test_absolute_clusters_follow_raw_counts(table_of):
    columns = sorted({*reports.CLUSTER_MEASURES, *hotspots.ABSOLUTE_MEASURES})
    size = lambda i: float(10 ** (i % 2 * 3))  # counts form two groups, everything per capita is the same
    rows = [(str(i), *[size(i) * (1 + i / 100) if c in ("total_confirmed", "max_cases_7d_avg") else 1.0 for c in columns]) for i in range(8)]
    clusters, _ = hotspots.absolute_clusters(table_of(rows, "entity string, " + ", ".join(f"{c} double" for c in columns)), 2, starts=3)
    found = {r.entity: r.cluster for r in clusters.collect()}
    assert len({found[str(i)] for i in range(0, 8, 2)}) == 1 and found["0"] != found["1"] and len(set(found.values())) == 2


def test_hotspot_clustering_labels_by_burden(spark, data_root):
    found = jobs.hotspot_clustering(spark, f"{data_root}/sf0.01").join(jobs.entity_profiles(spark, f"{data_root}/sf0.01"), "entity")
    means = found.groupBy("cluster", "burden_rank", "burden_label").agg(F.avg("cases_per_million").alias("m")).orderBy("burden_rank").collect()
    assert [r.burden_label for r in means] == hotspots.BURDEN_LABELS and [r.m for r in means] == sorted((r.m for r in means), reverse=True)


def test_stored_panels_are_written_without_a_further_shuffle(spark, data):
    plan = panels.panel_frame(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    files = jobs.prepare_panel(spark, data).select("entity", F.input_file_name()).distinct()
    assert files.count() == files.select("entity").distinct().count()
