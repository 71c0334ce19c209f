"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<name>.parquet``:
``confirmed_wide``, ``deaths_wide``, ``covariates`` and ``case_feed``.
Every job reads whole tables and builds its result as one lazy plan, except
where a step is inherently eager (fitting a model, running a stream to the
end of its input); such jobs write what they fit or maintain under the
session's checkpoint folder and return a DataFrame over it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY
from epiframe.operators import (evaluation, forecast, hotspots, indicators, learn, locations, panel,
                                provinces, reports, response, risk, scoring, situation, waves)
from epiframe.plans import panels
from epiframe.session import run_path, stored_once
from epiframe.sources import tables
from epiframe.streaming.feed import FeedLedger
from epiframe.streaming.labels import maintain_feed, maintain_labels

log = logging.getLogger(__name__)


# Ingest and the country-day panel ------------------------------------------------------------

def read_wide_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confirmed wide table under its declared schema (fails on bad day columns)."""
    return tables.read_wide_counts(spark, tables.table_path(data_dir, "confirmed_wide"))


def read_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_covariates(spark, tables.table_path(data_dir, "covariates"))


def _confirmed(spark, data_dir):
    return read_wide_counts(spark, data_dir)


def _deaths(spark, data_dir):
    return tables.read_wide_counts(spark, tables.table_path(data_dir, "deaths_wide"))


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.unpivot_dates(_confirmed(spark, data_dir), "value")


def sum_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.country_counts(_confirmed(spark, data_dir), "confirmed")


def join_cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.join_cases_deaths(panel.country_counts(_confirmed(spark, data_dir), "confirmed"),
                                   panel.country_counts(_deaths(spark, data_dir), "deaths"))


def count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces whose cumulative cases or deaths fell below the previous day, per measure."""
    return panel.count_corrections(_confirmed(spark, data_dir), "confirmed").unionByName(
        panel.count_corrections(_deaths(spark, data_dir), "deaths"))


def dynamic_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.dynamic_covariates(read_covariates(spark, data_dir))


def static_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.static_covariates(read_covariates(spark, data_dir))


def join_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.join_dynamic(join_cases_deaths(spark, data_dir), dynamic_covariates(spark, data_dir))


def join_static(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = panel.join_static(join_dynamic(spark, data_dir), static_covariates(spark, data_dir))
    return joined.select(ENTITY, DATE, *tables.STATIC_MEASURES)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = panel.forward_fill(join_dynamic(spark, data_dir))
    return filled.select(ENTITY, DATE, *tables.DYNAMIC_MEASURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.impute_median(join_static(spark, data_dir))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched panel, written as a table keyed by entity and date."""
    return panels.write_panel(spark, data_dir)


def reconcile_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which covariate location each country means; the panel built through the mapping is written beside it."""
    confirmed, deaths, covariates = panels.load_inputs(spark, data_dir)
    root = run_path(spark, "reconciled", data_dir)
    locations.match_names(confirmed.select("country_region"), covariates.select("location")).write.parquet(f"{root}/mapping")
    mapping = spark.read.parquet(f"{root}/mapping")
    panels.write_entity_table(panel.assemble_panel(
        confirmed, deaths, locations.rename_locations(covariates, mapping)), f"{root}/panel")
    return mapping


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_summary(panels.panel_frame(spark, data_dir))


# Indicators ----------------------------------------------------------------------------------

def _untrimmed(spark, data_dir):
    return panels.feature_frame(spark, data_dir, trim=False)


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.daily_increments(panels.panel_frame(spark, data_dir)).select(
        ENTITY, DATE, "new_cases", "new_deaths")


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _untrimmed(spark, data_dir).select(ENTITY, DATE, "cases_7d_avg", "deaths_7d_avg")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _untrimmed(spark, data_dir).select(ENTITY, DATE, "cases_lag_1d", "cases_lag_3d",
                                              "cases_lag_7d", "cases_lag_14d")


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _untrimmed(spark, data_dir).select(ENTITY, DATE, "growth_rate_7d")


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.doubling_time(panels.panel_frame(spark, data_dir)).select(
        ENTITY, DATE, "doubling_time")


def rt_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _untrimmed(spark, data_dir).select(ENTITY, DATE, "rt_proxy")


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.lead_targets(panels.panel_frame(spark, data_dir)).select(
        ENTITY, DATE, "target_7d", "target_14d")


def days_since_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.days_since_threshold(panels.panel_frame(spark, data_dir)).select(
        ENTITY, DATE, "days_since_100")


def fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.fatality_ratio(panels.panel_frame(spark, data_dir)).select(ENTITY, DATE, "cfr")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.calendar_features(panels.panel_frame(spark, data_dir)).select(
        ENTITY, DATE, "day_of_week", "month")


def trim_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.trim_incomplete(_untrimmed(spark, data_dir)).select(ENTITY, DATE)


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed feature panel, written as a table."""
    return panels.write_feature_panel(spark, data_dir)


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.labelled_frame(spark, data_dir).select(
        ENTITY, DATE, "risk_points", "risk_label", "risk_label_text")


def risk_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel, written as a table."""
    return panels.write_labelled_panel(spark, data_dir)


def latest_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's latest labelled row, highest risk first."""
    return panels.latest_risk_snapshot(panels.labelled_frame(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.latest_rows(panels.labelled_frame(spark, data_dir))


def outbreak_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.outbreak_series(panels.feature_frame(spark, data_dir)).select(
        ENTITY, DATE, "t", "confirmed", "cases_7d_avg")


def smoothed_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.smoothed_rt(panels.feature_frame(spark, data_dir))


# Reports ---------------------------------------------------------------------------------------

def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_known_values(panels.feature_frame(spark, data_dir))


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.count_labels(panels.labelled_frame(spark, data_dir))


def risk_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_by_date(panels.labelled_frame(spark, data_dir))


def cfr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cfr_distribution(last_known_values(spark, data_dir))


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.entity_profiles(panels.feature_frame(spark, data_dir))


def per_capita_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_profiles(spark, data_dir).select(ENTITY, "cases_per_million",
                                                   "peak_cases_per_million")


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.factor_correlations(entity_profiles(spark, data_dir))


def top_case_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_case_trends(panels.feature_frame(spark, data_dir))


def top_cumulative_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cumulative_trends(panels.feature_frame(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_history(panels.feature_frame(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.standardize(entity_profiles(spark, data_dir))


def vulnerability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.vulnerability_table(entity_profiles(spark, data_dir),
                                       latest_risk_snapshot(spark, data_dir))


def weekly_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths of each week by country, continent and worldwide, written as a table."""
    daily = panels.feature_frame(spark, data_dir, trim=False)
    continents = spark.read.parquet(tables.table_path(data_dir, "covariates")).select("location", DATE, "continent")
    return _written(situation.weekly_report(daily, continents), "weekly-situation")


def spread_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet places beside surging ones, week by week; the last week's alerts are written beside it."""
    return _with_summary(situation.spread_watch(_confirmed(spark, data_dir)), lambda rows: rows.where("alert").join(
        F.broadcast(rows.agg(F.max("week_end").alias("week_end"))), "week_end", "left_semi"), "spread-watch")


def delay_adjusted_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality ratios corrected for the delay of deaths; a comparison by age is written beside them."""
    return _with_summary(situation.delay_adjusted_fatality(
        panels.feature_frame(spark, data_dir, trim=False), static_covariates(spark, data_dir)), situation.age_comparison, "fatality")


# Model frames and learners ---------------------------------------------------------------------

def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_frame(panels.labelled_frame(spark, data_dir)).select(
        "frame", ENTITY, DATE, "target_7d", "risk_label")


def regression_split(spark, data_dir) -> DataFrame:
    frames = reports.model_frame(panels.labelled_frame(spark, data_dir))
    return reports.time_split(frames.where(F.col("frame") == "regression"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_split(spark, data_dir).select(ENTITY, DATE, "split", "target_7d")


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    test = regression_split(spark, data_dir).where(F.col("split") == "test")
    return reports.attach_population(test.select(ENTITY, DATE, "target_7d"),
                                     panels.panel_frame(spark, data_dir))


def _fit_or_load(spark: SparkSession, data_dir: str, kind: str, fit, **parameters) -> PipelineModel:
    """The model fitted to the input as it is now with these parameters, saved the first time."""
    key = [panels.input_fingerprint(spark, data_dir), *(f"{k}={v}" for k, v in sorted(parameters.items()))]
    return PipelineModel.load(stored_once(
        spark, "models", kind, *key, write=lambda path: fit(**parameters).write().save(path)))


def _report_metrics(spark: SparkSession, kind: str, key: tuple, metrics: DataFrame) -> DataFrame:
    path = run_path(spark, "metrics", kind, *map(str, key))
    metrics.write.parquet(path)
    saved = spark.read.parquet(path)
    log.info("%s hold-out metrics: %s", kind, saved.collect())
    return saved


def forest_model(spark: SparkSession, data_dir: str, num_trees: int = 200,
                 max_depth: int = 15) -> PipelineModel:
    """The 7-day forest forecaster, trained once for each state of the input and saved."""
    def fit(**parameters):
        train = regression_split(spark, data_dir).where(F.col("split") == "train")
        return learn.fit_forest_regressor(train, **parameters)
    return _fit_or_load(spark, data_dir, "forest", fit, num_trees=num_trees, max_depth=max_depth)


def boosted_model(spark: SparkSession, data_dir: str, rounds: int = 300) -> PipelineModel:
    def fit(**parameters):
        train = regression_split(spark, data_dir).where(F.col("split") == "train")
        return learn.fit_boosted_regressor(train, **parameters)
    return _fit_or_load(spark, data_dir, "boosted", fit, rounds=rounds)


def classification_split(spark, data_dir) -> DataFrame:
    frames = reports.model_frame(panels.labelled_frame(spark, data_dir))
    return reports.time_split(frames.where(F.col("frame") == "classification"))


def classifier_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    def fit():
        train = classification_split(spark, data_dir).where(F.col("split") == "train")
        return learn.fit_risk_classifier(train)
    return _fit_or_load(spark, data_dir, "classifier", fit)


def _test_predictions(spark, data_dir, model) -> DataFrame:
    test = regression_split(spark, data_dir).where(F.col("split") == "test")
    return model.transform(test).select(ENTITY, DATE, "target_7d",
                                        F.col("prediction").cast("double"))


def forest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period predictions of the forest; its hold-out metrics are saved beside the model."""
    model = forest_model(spark, data_dir)
    preds = _written(_test_predictions(spark, data_dir, model), "forest-predictions")
    _report_metrics(spark, "forest", (data_dir,), evaluation.regression_metrics(preds))
    return preds


def boosted_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    model = boosted_model(spark, data_dir)
    preds = _written(_test_predictions(spark, data_dir, model), "boosted-predictions")
    _report_metrics(spark, "boosted", (data_dir,), evaluation.regression_metrics(preds))
    return preds


def risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifier_model(spark, data_dir)
    test = classification_split(spark, data_dir).where(F.col("split") == "test")
    preds = _written(model.transform(test).select(ENTITY, DATE, "risk_label",
                                                  F.col("prediction").cast("int").alias("predicted_label")),
                     "classifier-predictions")
    _report_metrics(spark, "classifier", (data_dir,), evaluation.class_report(preds))
    return preds


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.feature_importance(forest_model(spark, data_dir))


def latest_feature_rows(spark, data_dir) -> DataFrame:
    return panels.latest_rows(panels.feature_frame(spark, data_dir))


def score_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted forecaster and risk classifier applied to every country's latest row."""
    scored = scoring.score_latest(latest_feature_rows(spark, data_dir), boosted_model(spark, data_dir),
                                  classifier_model(spark, data_dir))
    indexed = scoring.growth_risk_index(scored).select(
        ENTITY, DATE, "confirmed", "predicted_7d_cases", "risk_score", "risk_class",
        "risk_label_text")
    path = run_path(spark, "scores", data_dir)
    indexed.write.parquet(path)
    saved = spark.read.parquet(path)
    log.info("risk classes of the snapshot: %s",
             saved.groupBy("risk_label_text").count().collect())
    return saved


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest forecaster, 50 perturbed 28-day runs per country, final-step bands."""
    model = forest_model(spark, data_dir)
    _report_metrics(spark, "forest", (data_dir,),
                    evaluation.regression_metrics(_test_predictions(spark, data_dir, model)))
    latest = latest_feature_rows(spark, data_dir)
    ens = forecast.forecast_ensemble(latest, model, n_days=28, runs=50)
    bands = forecast.forecast_bands(ens)
    summary = forecast.forecast_summary(bands, latest).select(
        ENTITY, "last_date", "last_confirmed", F.date_add("last_date", 28).alias("horizon_date"),
        "lower", "median", "upper", "pct_change")
    path = run_path(spark, "forecast_bands", data_dir)
    summary.write.parquet(path)
    return spark.read.parquet(path)


def monthly_outlook(spark: SparkSession, data_dir: str, baseline: str = "highest") -> DataFrame:
    """Bands of every country's cumulative cases for the next 30 days, written as a table."""
    bands = forecast.outlook(panels.feature_frame(spark, data_dir), latest_feature_rows(spark, data_dir),
                             boosted_model(spark, data_dir), baseline=baseline)
    return _written(bands, "monthly-outlook")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and coverage of the four-week forecast, replayed from each month's first day.

    Start dates come after the last day that training targets reach. The
    forecasts with their later counts are written beside the report.
    """
    counts = panels.panel_frame(spark, data_dir)
    starts = forecast.monthly_starts(panels.feature_frame(spark, data_dir), counts, after="2022-01-07")
    replayed = forecast.replay_forecasts(starts, counts, forest_model(spark, data_dir))
    return forecast.backtest_errors(_written(replayed, "forecast-backtest"))


def province_outlook(spark: SparkSession, data_dir: str, cutoff: str = reports.TRAIN_CUTOFF) -> DataFrame:
    """Each province's new cases of the coming week and its share of the country's, from a date on.

    The model learns from counts before the date and is saved. Its errors, and
    the forecast of the week after the last day for every province, are
    written beside the result.
    """
    series = _written(provinces.province_series(_confirmed(spark, data_dir)), "province-series")
    model = _fit_or_load(spark, data_dir, "provinces", lambda before: provinces.fit_outlook(series, before), before=cutoff)
    recent = series.where(F.col(DATE) >= F.lit(cutoff).cast("date"))
    known = _written(provinces.predict_outlook(recent.where("cases_next_7d is not null"), model), "province-outlook")
    last_day = recent.agg(F.max(DATE).alias(DATE))
    _written(provinces.predict_outlook(recent.join(F.broadcast(last_day), DATE), model).drop("cases_next_7d"), "province-next-week")
    _report_metrics(spark, "provinces", (data_dir,), evaluation.regression_metrics(
        known.select(F.col("cases_next_7d").alias("target_7d"), "prediction")))
    return known


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_path(df.sparkSession, "reports", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Hotspots --------------------------------------------------------------------------------------

def _profiles(spark, data_dir) -> DataFrame:
    """Profiles as a written table: clustering reads them many times, and files need no release."""
    return _written(entity_profiles(spark, data_dir), "profiles")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.elbow_curve(_profiles(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters, cost = hotspots.hotspot_clusters(_profiles(spark, data_dir))
    log.info("hotspot clustering cost: %s", cost)
    return clusters


def absolute_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters, _ = hotspots.absolute_clusters(_profiles(spark, data_dir))
    return clusters


def hotspot_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four hotspot clusters with burden labels, written with a per-cluster summary."""
    profiles = _profiles(spark, data_dir)
    clusters, cost = hotspots.hotspot_clusters(profiles)
    with_cluster = profiles.join(clusters, ENTITY)
    labels = hotspots.burden_labels(with_cluster)
    out = clusters.join(labels.select("cluster", "burden_rank", "burden_label"), "cluster")
    out = out.select(ENTITY, "cluster", "burden_rank", "burden_label")
    root = run_path(spark, "hotspots", data_dir)
    out.write.parquet(root + "/assignments")
    hotspots.cluster_summary(with_cluster).write.parquet(root + "/summary")
    log.info("hotspot clustering cost: %s", cost)
    return spark.read.parquet(root + "/assignments")


def hotspot_reassignment(spark: SparkSession, data_dir: str, until: str = reports.TRAIN_CUTOFF) -> DataFrame:
    """Which countries changed hotspot group since a date, in the clustering made then."""
    features = panels.feature_frame(spark, data_dir)
    early = _written(reports.entity_profiles(features.where(F.col(DATE) < F.lit(until).cast("date"))), "early-profiles")
    path = run_path(spark, "hotspots", data_dir, until)
    hotspots.save_clustering(early, path)
    before = hotspots.place_profiles(early, path).select(
        ENTITY, F.col("cluster").alias("early_cluster"), F.col("burden_label").alias("early_label"))
    now = hotspots.place_profiles(reports.entity_profiles(features), path)
    return now.join(before, ENTITY, "left").select(
        ENTITY, "early_cluster", "early_label", "cluster", "burden_label",
        (F.col("cluster") != F.col("early_cluster")).alias("moved"))


# Waves and transmission ------------------------------------------------------------------------

def _series(spark, data_dir) -> DataFrame:
    return indicators.outbreak_series(panels.feature_frame(spark, data_dir))


def wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.wave_peaks(_series(spark, data_dir))


def early_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and how early the risk label warned of each wave; a summary is written beside it."""
    report = response.early_warnings(_series(spark, data_dir), wave_peaks(spark, data_dir),
                                     panels.labelled_frame(spark, data_dir))
    return _with_summary(report, response.warning_summary, "early-warning")


def wave_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-capita peaks of successive waves beside vaccination; a summary is written beside it."""
    report = response.wave_severity(wave_peaks(spark, data_dir), panels.feature_frame(spark, data_dir))
    return _with_summary(report, response.severity_summary, "wave-severity")


def policy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How transmission changes 1 to 28 days after a country tightens its policy."""
    return response.policy_lag(read_covariates(spark, data_dir), panels.feature_frame(spark, data_dir))


def _with_summary(report: DataFrame, summarize: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    spark = report.sparkSession
    root = run_path(spark, "reports", name)
    report.write.parquet(f"{root}/rows")
    report = spark.read.parquet(f"{root}/rows")
    summarize(report).write.parquet(f"{root}/summary")
    return report


def wave_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.detect_waves(_series(spark, data_dir))


def _wave_fit(spark, data_dir):
    series = _series(spark, data_dir)
    segments = waves.detect_waves(series)
    fits = waves.wave_transmission_fit(series, segments, panels.feature_frame(spark, data_dir))
    return series, segments, fits


def wave_transmission_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wave_fit(spark, data_dir)[2]


def wave_transmission_fit_all_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIR rates, R0 and severity for every detected wave of every country."""
    series = _series(spark, data_dir)
    segments = waves.detect_waves(series)
    return waves.all_wave_transmission_fits(series, segments, panels.feature_frame(spark, data_dir))


def timeline_transmission_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves.timeline_transmission_fit(_series(spark, data_dir),
                                           panels.feature_frame(spark, data_dir))


def fitted_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    series, segments, fits = _wave_fit(spark, data_dir)
    return waves.fitted_vs_observed(series, segments, fits)


def transmission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waves, a first-wave SIR fit and a severity class per country, written as a table."""
    series, segments, fits = _wave_fit(spark, data_dir)
    report = waves.transmission_report(panels.feature_frame(spark, data_dir), series, segments, fits)
    path = run_path(spark, "transmission", data_dir)
    report.write.parquet(path)
    return spark.read.parquet(path)


# Feed streams ----------------------------------------------------------------------------------

def _feed(spark, data_dir) -> FeedLedger:
    return maintain_feed(spark, tables.table_path(data_dir, "case_feed"))


def feed_panel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-day panel maintained from the streamed province feed."""
    return _feed(spark, data_dir).panel()


def streaming_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk labels maintained from the feed-built panel and the covariates."""
    return maintain_labels(spark, tables.table_path(data_dir, "case_feed"),
                           tables.table_path(data_dir, "covariates")).labels()


def feed_wide_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days on which the panel kept from the feed and the published wide tables disagree."""
    return panel.count_differences(feed_panel_stream(spark, data_dir), join_cases_deaths(spark, data_dir))


def feed_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).revisions()


def feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every province count, with the time in which it was current."""
    return _feed(spark, data_dir).history()


def late_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).late_reports()


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month of the streamed feed: how late reports arrive, and the trend."""
    return _feed(spark, data_dir).lateness_profile()
