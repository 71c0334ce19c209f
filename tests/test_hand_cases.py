"""Small hand-derived cases for the semantics that are easy to get wrong."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from epiframe.operators import  indicators, panel, risk

D0 = dt.date(2021, 1, 1)


def days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]


def series_frame(spark, values, entity="A", column="confirmed"):
    return spark.createDataFrame([(entity, d, v) for d, v in zip(days(len(values)), values)],
                                 f"entity string, date date, {column} long")


def ordered(df, col):
    return [r[col] for r in df.orderBy("entity", "date").collect()]


def test_increments_average_and_doubling(spark):
    df = series_frame(spark, [0, 0, 10, 20, 18, 27]).withColumn("deaths", F.lit(0).cast("long"))
    df = indicators.doubling_time(indicators.rolling_average(indicators.daily_increments(df)))
    assert ordered(df, "new_cases") == [None, 0, 10, 10, 0, 9]
    avg = ordered(df, "cases_7d_avg")
    assert avg[0] is None
    assert avg[1:] == pytest.approx([0, 5, 20 / 3, 5, 5.8])
    dt_ = ordered(df, "doubling_time")
    assert dt_[:5] == [None, None, 1.0, 1.0, None]
    assert dt_[5] == pytest.approx(math.log(2) / math.log(1.5))


def test_growth_and_rt_from_averages(spark):
    avgs = [9.0] + [0.0] * 6 + [30.0]
    df = spark.createDataFrame([("A", d, v) for d, v in zip(days(8), avgs)],
                               "entity string, date date, cases_7d_avg double")
    out = indicators.growth_and_rt(df).orderBy("date").collect()[-1]
    assert out.growth_rate_7d == pytest.approx(2.1)
    assert out.rt_proxy == pytest.approx(3.0)


def test_days_since_threshold(spark):
    a = series_frame(spark, [50, 99, 100, 150])
    b = series_frame(spark, [1, 2], entity="B")
    out = indicators.days_since_threshold(a.unionByName(b))
    assert ordered(out, "days_since_100") == [-2, -1, 0, 1, 0, 0]


def test_trim_keeps_rows_16_to_n_minus_7(spark):
    frames = [series_frame(spark, list(range(n)), entity=f"E{n}") for n in (22, 23, 30)]
    df = frames[0].unionByName(frames[1]).unionByName(frames[2]).withColumn(
        "deaths", F.lit(0).cast("long"))
    kept = indicators.add_features(df).groupBy("entity").count().collect()
    assert {r.entity: r["count"] for r in kept} == {"E23": 1, "E30": 8}


def test_forward_fill_and_leading_zero(spark):
    vals = [None, 4.0, None, 0.0, None]
    df = spark.createDataFrame([("A", d, v) for d, v in zip(days(5), vals)],
                               "entity string, date date, stringency_index double")
    assert ordered(panel.forward_fill(df, ["stringency_index"]), "stringency_index") == [
        0.0, 4.0, 4.0, 0.0, 0.0]


def test_sum_subregions_all_null_group_is_zero(spark):
    rows = [("P1", "X", D0, 3), (None, "X", D0, None), ("P1", "Y", D0, None), (None, "Y", D0, None)]
    df = spark.createDataFrame(rows, "province_state string, country_region string, date date, value long")
    out = {r.entity: r.confirmed for r in panel.sum_subregions(df).collect()}
    assert out == {"X": 3, "Y": 0}


def test_static_last_non_null_and_interpolated_median(spark):
    rows = [("L", d, v) for d, v in zip(days(3), [5.0, 7.0, None])]
    df = spark.createDataFrame(rows, "location string, date date, population double")
    assert panel.static_covariates(df).collect()[0].population == 7.0
    vals = [1.0, 2.0, 3.0, 10.0, None]
    p = spark.createDataFrame([(f"E{i}", D0, v) for i, v in enumerate(vals)],
                              "entity string, date date, population double")
    filled = {r.entity: r.population for r in panel.impute_median(p, ["population"]).collect()}
    assert filled["E4"] == 2.5


@pytest.mark.parametrize("rt,growth,avg7,pop,points,label", [
    (1.0, 0.05, 20.0, 1e6, 0, "Low"),
    (1.5, 0.2, 20.0, 1e6, 2, "Medium"),
    (2.0, 0.5, 100.0, 1e6, 5, "High"),
    (2.1, 0.6, 21.0, 1e6, 7, "Critical"),
    (1.0, 0.0, 600.0, None, 0, "Low"),
])
def test_risk_points(spark, rt, growth, avg7, pop, points, label):
    df = spark.createDataFrame([(rt, growth, avg7, pop)],
                               "rt_proxy double, growth_rate_7d double, cases_7d_avg double, population double")
    r = risk.add_risk_labels(df).collect()[0]
    assert (r.risk_points, r.risk_label_text) == (points, label)


def test_absent_population_column_defaults_to_a_million(spark):
    df = spark.createDataFrame([(1.0, 0.0, 600.0)],
                               "rt_proxy double, growth_rate_7d double, cases_7d_avg double")
    r = risk.add_risk_labels(df).collect()[0]
    assert (r.risk_points, r.risk_label_text) == (3, "Medium")


class _Fixed:
    def __init__(self, value):
        self.value = value

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.value))


def test_corrections_inside_wide_rows(spark):
    cols = ["province_state", "country_region", "lat", "lon",
            "d_2021_01_01", "d_2021_01_02", "d_2021_01_03", "d_2021_01_04", "d_2021_01_05"]
    rows = [("P", "X", 0.0, 0.0, 5, 9, 7, None, 3),      # falls 2 on the 3rd; null cell breaks the 5th
            ("P", "X", 0.0, 0.0, 5, 9, 7, None, 3),      # a copy of the row above
            (None, "Y", None, None, 10, 4, 4, 1, 2),     # falls 6 on the 2nd and 3 on the 4th
            ("Q", "X", 1.0, 1.0, 0, 0, 1, 1, 2)]         # never falls
    wide = spark.createDataFrame(rows, ", ".join(
        f"{c} {'string' if c in cols[:2] else 'double' if c in cols[2:4] else 'long'}"
        for c in cols))
    got = {(r.country_region, r.province_state): (r.n_corrections, r.largest_drop,
                                                  r.first_correction_date.day,
                                                  r.last_correction_date.day)
           for r in panel.count_corrections(wide, "confirmed").collect()}
    assert got == {("X", "P"): (1, 2, 3, 3), ("Y", None): (2, 6, 2, 4)}
