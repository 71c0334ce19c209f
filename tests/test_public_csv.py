"""Public CSV files: awkward names come back unchanged, and columns may come in any order."""

import datetime as dt
import os

import pytest

from epiframe.plans import jobs, panels
from epiframe.sources import tables
from epiframe.sources.csv_files import write_csv

DAYS = ["d_2020_01_22", "d_2020_12_03"]
# Made-up names that a careless reader or writer would change.
NAMES = ["X, Republic of", 'The "Isles"', "two\nlines", "two\r\nlines", " outer ", "", None, "São", "back\\slash", "#1", "'", '"',
         "\t", "a\\\"b"]


def test_names_come_back_unchanged(table_of, tmp_path):
    rows = [(name, f"C{name}", 1.5, None, i, None) for i, name in enumerate(NAMES)]
    wide = table_of(rows, "province_state string, country_region string, lat double, lon double, "
                    + ", ".join(f"{d} long" for d in DAYS))
    tables.write_public_counts(wide, str(tmp_path / "csv"))
    found = tables.read_wide_counts(wide.sparkSession, str(tmp_path / "csv"), "csv")
    assert found.columns == wide.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wide.collect()))
    header = next(p for p in (tmp_path / "csv").iterdir() if p.suffix == ".csv").read_text().splitlines()[0]
    assert header == "Province/State,Country/Region,Lat,Long,1/22/20,12/3/20"


def test_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\n,X,1,2,10,20\n")
    (tmp_path / "b.csv").write_text("1/24/20,1/23/20,Lat,1/22/20,Long,Country/Region,Province/State\n3,200,1,100,2,Y,P\n")
    found = tables.read_wide_counts(spark, str(tmp_path), "csv")
    assert {(r.country_region, r.d_2020_01_22, r.d_2020_01_23, r.d_2020_01_24) for r in found.collect()} == {
        ("X", 10, 20, None), ("Y", 100, 200, 3)}
    other = tmp_path / "covariates"
    other.mkdir()
    (other / "a.csv").write_text("location,date,population,median_age\nX,2020-01-22,1000,40.5\n")
    (other / "b.csv").write_text("median_age,note,date,location,population\n30,n,2020-01-22,Y,2000\n")
    rows = tables.read_covariates(spark, str(other), "csv").collect()
    assert {(r.location, r.date, r.population, r.median_age) for r in rows} == {
        ("X", dt.date(2020, 1, 22), 1000.0, 40.5), ("Y", dt.date(2020, 1, 22), 2000.0, 30.0)}


@pytest.mark.parametrize("name", ["01/22/20", "1/22/2020", "d_2020_01_22", "13/1/20"])
def test_other_day_names_are_rejected(spark, tmp_path, name):
    (tmp_path / "a.csv").write_text(f"Province/State,Country/Region,Lat,Long,{name}\n,X,1,2,10\n")
    with pytest.raises(tables.SchemaError, match=name):
        tables.read_wide_counts(spark, str(tmp_path / "a.csv"), "csv")


def test_jobs_run_on_imported_csv(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    wide = {t: tables.read_wide_counts(spark, tables.table_path(source, t)) for t in ("confirmed_wide", "deaths_wide")}
    for name, df in wide.items():  # days and rows in falling order
        tables.write_public_counts(df.select(*reversed(df.columns)).orderBy(df.country_region.desc()), str(tmp_path / name))
    covariates = spark.read.parquet(tables.table_path(source, "covariates"))
    write_csv(covariates.select(*sorted(covariates.columns)), str(tmp_path / "covariates"))
    files = [str(tmp_path / t) for t in ("confirmed_wide", "deaths_wide", "covariates")]
    expected = jobs.prepare_panel(spark, source)
    assert panels.panel_from_csv(spark, *files).exceptAll(expected).isEmpty()
    panels.import_csv(spark, *files, str(tmp_path / "data"))
    built = jobs.prepare_panel(spark, str(tmp_path / "data"))
    assert built.count() == expected.count() and built.exceptAll(expected).isEmpty()
