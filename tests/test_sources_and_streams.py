"""Readers, the streamed feed ledger and k-means hotspots on built inputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epiframe.operators import hotspots, panel
from epiframe.sources.tables import SchemaError, read_covariates, read_wide_counts
from epiframe.streaming.feed import FeedLedger, batch_feed_panel
from epiframe.streaming.labels import label_feed_panel, maintain_labels
from epiframe.sources.tables import FEED_SCHEMA


def test_csv_wide_counts_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="wide-csv-")
    path = os.path.join(folder, "confirmed.csv")
    with open(path, "w") as fh:
        fh.write('Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\n')
        fh.write(',"Kakakaka, Republic of",1.5,2.5,0,3\n')
        fh.write('Île North,"Kakakaka, Republic of",,,1,\n')
    wide = read_wide_counts(spark, path, fmt="csv")
    sums = {(r.entity, r.date): r.confirmed for r in panel.country_counts(wide, "confirmed").collect()}
    assert sums == {("Kakakaka, Republic of", dt.date(2020, 1, 22)): 1,
                    ("Kakakaka, Republic of", dt.date(2020, 1, 23)): 3}


def test_bad_day_column_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="wide-bad-")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w") as fh:
        fh.write("Province/State,Country/Region,Lat,Long,1/22/20,2/30/20,total\n,X,0,0,1,2,3\n")
    with pytest.raises(SchemaError, match="2/30/20, total"):
        read_wide_counts(spark, path, fmt="csv")


def test_csv_covariates_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="cov-csv-")
    path = os.path.join(folder, "covariates.csv")
    # Made-up covariate rows for the test, with an extra column and a NaN.
    with open(path, "w") as fh:
        fh.write("iso_code,location,date,population,stringency_index,note\n")
        fh.write("AAA,Kakakaka,2021-01-02,1000.5,NaN,x\n")
        fh.write("AAA,Kakakaka,2021-01-03,,12.5,y\n")
    df = read_covariates(spark, path, fmt="csv")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("location", "string"), ("date", "date"), ("stringency_index", "double"),
        ("population", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("Kakakaka", dt.date(2021, 1, 2), None, 1000.5),
        ("Kakakaka", dt.date(2021, 1, 3), 12.5, None)]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("place,date\nKakakaka,2021-01-02\n")
    with pytest.raises(SchemaError, match="location"):
        read_covariates(spark, bad, fmt="csv")


def _feed_rows():
    # Made-up feed messages for the test: a copy, a late revision and a null province.
    t = dt.datetime
    return [
        (1, "P", "X", dt.date(2021, 1, 1), 10, 1, "daily", t(2021, 1, 2, 1)),
        (2, None, "X", dt.date(2021, 1, 1), 5, None, "daily", t(2021, 1, 2, 2)),
        (2, None, "X", dt.date(2021, 1, 1), 5, None, "daily", t(2021, 1, 2, 2)),
        (3, "P", "X", dt.date(2021, 1, 2), 12, 1, "daily", t(2021, 1, 3, 1)),
        (4, "P", "X", dt.date(2021, 1, 1), 11, 2, "revision", t(2021, 1, 6, 1)),
        (5, "Q", "Y", dt.date(2021, 1, 1), 7, 0, "backfill", t(2021, 1, 9, 1)),
    ]


def test_ledger_survives_restart_and_accepts_late_rows(spark):
    rows = _feed_rows()
    folder = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="ledger-")
    first = spark.createDataFrame(rows[:4], FEED_SCHEMA)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    ledger = FeedLedger(spark, os.path.join(folder, "*"), state)
    ledger.run()
    assert ledger.panel().where("entity = 'X' AND date = '2021-01-01'").collect()[0].confirmed == 15
    spark.createDataFrame(rows[4:], FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "part2"))
    ledger = FeedLedger(spark, os.path.join(folder, "*"), state)
    ledger.run()
    ledger.run()  # nothing new: the restart must change nothing
    got = sorted(tuple(r) for r in ledger.panel().collect())
    want = sorted(tuple(r) for r in batch_feed_panel(spark.createDataFrame(rows, FEED_SCHEMA))
                  .select("entity", "date", "confirmed", "deaths", "n_provinces").collect())
    assert got == want
    x = ledger.panel().where("entity = 'X' AND date = '2021-01-01'").collect()[0]
    assert (x.confirmed, x.deaths, x.n_provinces) == (16, 2, 2)
    rev = ledger.revisions().collect()
    assert [(r.province_state, r.first_confirmed, r.final_confirmed, r.n_versions) for r in rev] == [
        ("P", 10, 11, 2)]
    late = {(r.country_region, r.report_date): (r.n_reports, r.n_late)
            for r in ledger.late_reports().collect()}
    assert late[("X", dt.date(2021, 1, 1))] == (3, 1)
    assert late[("Y", dt.date(2021, 1, 1))] == (1, 1)
    # Delays in whole hours: X has 25, 26, 25 and 121 (the copy counts once), Y has 193.
    profile = {r.country_region: r for r in ledger.lateness_profile().collect()}
    x, y = profile["X"], profile["Y"]
    assert (x.month, x.n_reports, x.n_late, x.late_share) == (dt.date(2021, 1, 1), 4, 1, 0.25)
    assert (x.median_delay_hours, x.p90_delay_hours, x.max_delay_hours) == pytest.approx(
        (25.5, 92.5, 121.0))
    assert x.late_share_change is None
    assert (y.n_reports, y.n_late, y.median_delay_hours, y.max_delay_hours) == (1, 1, 193.0, 193.0)


def test_hotspot_clusters_recover_planted_groups(spark):
    rows = []
    for g in range(4):
        for i in range(10):
            base = float(g * 100)
            rows.append((f"G{g}E{i}", base + i * 0.1, base, base * 10 + i, base, base, base,
                         base + 1, base + 2, float(g)))
    cols = ["entity", "peak_growth_rate", "avg_rt", "cases_per_million", "peak_cases_per_million",
            "avg_stringency", "avg_vaccination", "population_density", "median_age", "group"]
    prof = spark.createDataFrame(rows, cols)
    clusters, cost = hotspots.hotspot_clusters(prof, starts=3)
    joined = clusters.join(prof, "entity")
    pairs = joined.groupBy("group").agg(F.countDistinct("cluster").alias("k")).collect()
    assert all(r.k == 1 for r in pairs)
    assert joined.select("cluster").distinct().count() == 4
    labels = {r.cluster: r.burden_label for r in hotspots.burden_labels(joined).collect()}
    top = joined.where("group = 3").first().cluster
    assert labels[top] == "Very High Burden"


def test_label_upkeep_after_restart_equals_a_full_recompute(spark):
    # Made-up feed and covariates for the test: two countries over 40 days;
    # the second part brings new days, a revision and a late report.
    t0 = dt.datetime(2021, 1, 1)
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(days=i)
    first, second, fid = [], [], 0
    for i in range(40):
        part = first if i < 30 else second
        for prov, country, base in (("P", "X", 3), ("Q", "X", 5), (None, "Y", 11)):
            fid += 1
            cases = base * (i + 1) ** 2
            part.append((fid, prov, country, day(i), cases, cases // 50, "daily",
                         t0 + dt.timedelta(days=i + 1)))
    second.append((fid + 1, "P", "X", day(10), 999, 9, "revision", t0 + dt.timedelta(days=33)))
    second.append((fid + 2, "Q", "X", day(12), 800, 8, "backfill", t0 + dt.timedelta(days=34)))
    cov_rows = [(loc, d, float(20 + i % 5), 1.0e6 if loc == "X" else 2.0e6, 50.0)
                for loc in ("X", "Y") for i, d in enumerate(day(j) for j in range(-3, 40))]
    folder = tempfile.mkdtemp(prefix="feed-labels-")
    cov_path = os.path.join(folder, "covariates.parquet")
    spark.createDataFrame(cov_rows, "location string, date date, stringency_index double, "
                                    "population double, median_age double").write.parquet(cov_path)
    feed_dir = os.path.join(folder, "feed")
    state = tempfile.mkdtemp(prefix="labels-state-")
    early = [r for r in first if r[3] < day(5)]
    spark.createDataFrame(early, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed_dir, "a0"))
    # Five days are too few for a row that survives trimming.
    assert maintain_labels(spark, os.path.join(feed_dir, "*"), cov_path, state).labels().count() == 0
    spark.createDataFrame(first, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed_dir, "a"))
    maintain_labels(spark, os.path.join(feed_dir, "*"), cov_path, state)
    spark.createDataFrame(second, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(feed_dir, "b"))
    maintainer = maintain_labels(spark, os.path.join(feed_dir, "*"), cov_path, state)
    got = sorted(tuple(r) for r in maintainer.labels().collect())
    everything = spark.createDataFrame(first + second, FEED_SCHEMA)
    want = sorted(tuple(r) for r in label_feed_panel(
        batch_feed_panel(everything), spark.read.parquet(cov_path)).collect())
    assert len(got) == 2 * (40 - 15 - 7)
    assert got == want

    # Only covariates change: X becomes small, Y loses its population and takes the median.
    new_path = os.path.join(folder, "covariates-new.parquet")
    (spark.read.parquet(cov_path).withColumn("population", F.when(F.col("location") == "X", 5000.0))
     .write.parquet(new_path))
    maintainer = maintain_labels(spark, os.path.join(feed_dir, "*"), new_path, state)
    changed = sorted(tuple(r) for r in maintainer.labels().collect())
    assert changed != got
    assert changed == sorted(tuple(r) for r in label_feed_panel(
        batch_feed_panel(everything), spark.read.parquet(new_path)).collect())
    maintain_labels(spark, os.path.join(feed_dir, "*"), new_path, state)
    assert spark.read.parquet(maintainer.summary_path).count() == 4  # nothing changed, no new update


def test_readers_keep_columns_that_only_later_files_have(spark, tmp_path):
    from epiframe.sources.tables import read_covariates, read_wide_counts
    wide = "province_state string, country_region string, lat double, lon double, "
    for i, day in enumerate(("d_2020_01_22", "d_2020_01_23")):
        spark.createDataFrame([(None, f"c{i}", 0.0, 0.0, i + 5)], f"{wide}{day} long").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/wide")
    rows = {r.country_region: (r.d_2020_01_22, r.d_2020_01_23)
            for r in read_wide_counts(spark, f"{tmp_path}/wide").collect()}
    assert rows == {"c0": (5, None), "c1": (None, 6)}
    for measure in ("population", "median_age"):
        spark.sql(f"select 'x' location, date'2020-01-01' date, 1.0D {measure}").write.mode("append").parquet(
            f"{tmp_path}/covariates")
    assert {"population", "median_age"} <= set(read_covariates(spark, f"{tmp_path}/covariates").columns)


def test_parquet_days_need_the_parquet_form(spark, tmp_path):
    (spark.sql("select 'p' province_state, 'c' country_region, 0D lat, 0D lon, 1L `1/2/21`")
     .write.parquet(f"{tmp_path}/wide"))
    with pytest.raises(SchemaError, match="1/2/21"):
        read_wide_counts(spark, f"{tmp_path}/wide")


def test_stored_results_are_whole_and_follow_their_input(spark, tmp_path):
    from epiframe.session import path_fingerprint, stored_once
    source, tries = f"{tmp_path}/in", []

    def write(path):
        tries.append(path)
        spark.range(len(tries)).write.parquet(path)
        if len(tries) == 1:
            raise RuntimeError("interrupted")

    def stored():
        return spark.read.parquet(stored_once(spark, "test", path_fingerprint(spark, source), write=write)).count()

    spark.range(3).write.parquet(source)
    with pytest.raises(RuntimeError):
        stored()
    assert [stored(), stored()] == [2, 2]  # the interrupted attempt is not read, the next one is kept
    spark.range(3).write.mode("append").parquet(source)
    assert stored() == 3
