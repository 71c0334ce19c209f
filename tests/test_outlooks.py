"""Forecasts that are replayed, extended and split by province: no look ahead, and bands as promised."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epiframe.operators import hotspots, provinces, reports, situation
from epiframe.plans import jobs
from epiframe.sources import tables


class Growth:
    """Predicts the counts a fixed factor higher."""

    def __init__(self, factor):
        self.factor = factor

    def transform(self, df):
        return df.withColumn("prediction", F.col("confirmed") * self.factor)


def test_profiles_are_placed_in_a_saved_clustering(spark, table_of, tmp_path):
    columns = reports.CLUSTER_MEASURES
    rows = [(f"{g}{i}", *[10.0 * g + 0.1 * i + j for j in range(len(columns))]) for g in range(4) for i in range(5)]
    schema = "entity string, " + ", ".join(f"{c} double" for c in columns)
    early = table_of(rows, schema).withColumn("median_age", F.lit(40.0))  # a measure without any spread
    hotspots.save_clustering(early, str(tmp_path / "saved"), starts=3)
    placed = {r.entity: r for r in hotspots.place_profiles(early, str(tmp_path / "saved")).collect()}
    assert all(len({placed[f"{g}{i}"].cluster for i in range(5)}) == 1 for g in range(4))
    assert [placed[f"{g}0"].burden_label for g in (3, 2, 1, 0)] == hotspots.BURDEN_LABELS
    # One country moves to the group of another; a new one is placed too.
    now = early.where("entity = '30'").withColumn("entity", F.explode(F.array(F.lit("00"), F.lit("new"))))
    assert {r.entity: r.cluster for r in hotspots.place_profiles(now, str(tmp_path / "saved")).collect()} == {
        "00": placed["30"].cluster, "new": placed["30"].cluster}


@pytest.mark.parametrize("distinct", [1, 2])
def test_clustering_of_few_distinct_profiles(table_of, tmp_path, distinct):
    columns = reports.CLUSTER_MEASURES
    rows = [(str(i), *[float(i % distinct)] * len(columns)) for i in range(6)]
    profiles = table_of(rows, "entity string, " + ", ".join(f"{c} double" for c in columns))
    hotspots.save_clustering(profiles, str(tmp_path / "saved"), starts=2)
    placed = hotspots.place_profiles(profiles, str(tmp_path / "saved")).collect()
    assert len({r.cluster for r in placed}) == distinct and all(r.burden_label for r in placed)


def wide_provinces(table_of, growth):
    """Made-up counts of provinces that grow by a weekly factor, over 120 days up to 2022-03-01."""
    days = [dt.date(2021, 11, 2) + dt.timedelta(days=i) for i in range(120)]
    rows = [(f"P{i}", f"C{i % 3}", 1.0, 1.0, *[int(100 * (i + 1) * growth ** (d / 7)) for d in range(120)]) for i in range(12)]
    rows.append((None, "C0", 1.0, 1.0, *[5] * 120))
    return table_of(rows, "province_state string, country_region string, lat double, lon double, "
                    + ", ".join(f"d_{d:%Y_%m_%d} long" for d in days))


def test_province_outlook_follows_growth(table_of):
    series = provinces.province_series(wide_provinces(table_of, 1.3))
    found = provinces.predict_outlook(series.where("date >= '2022-01-01'"), provinces.fit_outlook(series, "2022-01-01"))
    rows = found.where("cases_next_7d > 0").collect()
    assert rows and all(r.prediction == pytest.approx(r.cases_next_7d, rel=.05) for r in rows)
    shares = found.groupBy("country_region", "date").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1) for r in shares)
    assert found.where("province_state is null").isEmpty() and found.where("date > '2022-02-22' and cases_next_7d is not null").isEmpty()


def test_province_outlook_sees_no_later_counts(spark, table_of):
    wide = wide_provinces(table_of, 1.2)
    later = [c for c, d in tables.day_columns(wide) if d >= dt.date(2022, 1, 10)]
    def predict(df):
        series = provinces.province_series(df)
        found = provinces.predict_outlook(series.where("date between '2022-01-01' and '2022-01-09'"), provinces.fit_outlook(series, "2022-01-01"))
        return {(r.province_state, r.date): r.prediction for r in found.collect()}
    assert predict(wide) == predict(wide.withColumns({c: F.lit(10**6) for c in later}))


def test_province_outlook_beats_the_training_mean(spark, data_root):
    found = jobs.province_outlook(spark, f"{data_root}/sf0.01")
    train = provinces.province_series(jobs.read_wide_counts(spark, f"{data_root}/sf0.01")).where("date <= '2021-12-24'")
    mean = train.agg(F.avg("cases_next_7d")).first()[0]
    error = found.agg(F.avg(F.abs(F.col("prediction") - F.col("cases_next_7d"))),
                      F.avg(F.abs(F.lit(mean) - F.col("cases_next_7d")))).first()
    assert error[0] < 0.5 * error[1] and not math.isnan(error[0])
    assert found.agg(F.min("date"), F.max("date")).first()[:] == (dt.date(2022, 1, 1), dt.date(2023, 3, 2))


def test_many_places_in_one_spot_are_summed_without_listing_pairs(spark, table_of):
    # Made-up counts: 3,000 places side by side, one across the date line from them, one far away, one without a position.
    first = dt.date(2021, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(29)]
    schema = "province_state string, country_region string, lat double, lon double, " + ", ".join(
        f"d_{d:%Y_%m_%d} long" for d in days)
    row = lambda name, lat, lon, per_day: (name, "X", lat, lon, *(None if i == 14 else per_day * i for i in range(29)))
    places = [row(f"P{i}", 0.0, 179.5, 1) for i in range(3000)]
    places += [row(None, 0.0, -179.5, 2), row("far", 60.0, 0.0, 5), row("nowhere", None, 0.0, 9)]
    found = {(r.province_state, r.week_end): r for r in situation.spread_watch(table_of(places, schema)).where(
        "province_state is null or province_state in ('P7', 'far', 'nowhere')").collect()}
    counts = lambda name, day: (found[name, days[day]].cases, found[name, days[day]].n_nearby, found[name, days[day]].nearby_cases)
    # The count of day 14 is missing and takes that of day 13.
    assert len(found) == 9
    assert [counts("P7", d) for d in (14, 21, 28)] == [
        (6, 3000, 2999 * 6 + 12), (8, 3000, 2999 * 8 + 16), (7, 3000, 2999 * 7 + 14)]
    assert counts(None, 28) == (14, 3000, 21000) and counts("far", 28) == (35, 0, 0)
