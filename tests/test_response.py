"""Hand-derived cases of warnings, wave severity and policy lag (all counts made up for the tests)."""

from datetime import date, timedelta

import pytest

from epiframe.operators import panel, response

START = date(2021, 1, 1)


def day(n):
    return START + timedelta(days=n)


def test_warning_counts_only_within_the_rise(spark):
    averages = [5.0, 2.0, 2.0, 6.0, 9.0, 4.0, 3.0, 8.0]
    series = spark.createDataFrame([("A", day(i), v) for i, v in enumerate(averages)],
                                   "entity string, date date, cases_7d_avg double")
    peaks = spark.createDataFrame([("A", 0, day(4)), ("A", 1, day(7))], "entity string, wave int, date date")
    labels = spark.createDataFrame([("A", day(0), 3), ("A", day(3), 2), ("A", day(4), 3), ("A", day(5), 3),
                                    ("A", day(6), 1), ("B", day(6), 3)], "entity string, date date, risk_label int")
    report = response.early_warnings(series, peaks, labels)
    assert sorted(map(tuple, report.collect())) == [
        ("A", 0, day(2), day(4), day(3), 1), ("A", 1, day(6), day(7), None, None)]
    assert tuple(response.warning_summary(report).first()) == (2, 0.5, 1.0)


def test_severity_compares_with_the_preceding_wave(spark):
    peaks = spark.createDataFrame([("A", 0, day(1)), ("A", 1, day(5)), ("B", 0, day(1))],
                                  "entity string, wave int, date date")
    features = spark.createDataFrame(
        [("A", day(1), 10.0, 1e6, 0.0), ("A", day(5), 15.0, 1e6, 61.0), ("A", day(6), 99.0, 1e6, 61.0),
         ("B", day(1), 10.0, None, 60.0)],
        "entity string, date date, cases_7d_avg double, population double, people_fully_vaccinated_per_hundred double")
    report = response.wave_severity(peaks, features)
    rows = {(r.entity, r.wave): r for r in report.collect()}
    assert rows["A", 0].change_pct is None and not rows["A", 0].high_coverage
    assert rows["A", 1].peak_per_million == pytest.approx(15.0) and rows["A", 1].high_coverage
    assert rows["A", 1].change_pct == pytest.approx(50.0)
    assert rows["B", 0].peak_per_million is None and not rows["B", 0].high_coverage
    assert [tuple(r) for r in response.severity_summary(report).collect()] == [(True, 1, pytest.approx(50.0))]


def test_policy_lag_takes_reported_tightenings(spark):
    stringency = [(0, 10.0), (1, None), (2, 20.0), (2, 20.0), (3, 15.0), (4, 30.0)]
    covariates = spark.createDataFrame([("A", day(i), v) for i, v in stringency],
                                       "location string, date date, stringency_index double")
    features = spark.createDataFrame([("A", day(2), 2.0), ("A", day(3), 1.5), ("A", day(4), 1.0), ("A", day(5), 1.25)],
                                     "entity string, date date, rt_proxy double")
    rows = sorted(map(tuple, response.policy_lag(covariates, features, days=4).collect()))
    assert rows == [(1, 2, -0.125, 0.5), (2, 1, -1.0, 1.0), (3, 1, -0.75, 1.0), (4, 0, None, None)]


def test_panel_reads_each_count_table_as_days_once(spark, data_root):
    from epiframe.sources import tables
    folder = f"{data_root}/sf0.001"
    wide = [tables.read_wide_counts(spark, tables.table_path(folder, t)) for t in ("confirmed_wide", "deaths_wide")]
    covariates = tables.read_covariates(spark, tables.table_path(folder, "covariates"))
    built = panel.assemble_panel(*wide, covariates)
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate stack") == 2
    cases = panel.join_cases_deaths(panel.country_counts(wide[0], "confirmed"), panel.country_counts(wide[1], "deaths"))
    assert built.exceptAll(panel.enrich_counts(cases, covariates)).isEmpty()
