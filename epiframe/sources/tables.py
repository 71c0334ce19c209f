"""Readers for the surveillance tables, each with a declared schema.

Three inputs feed the engine:

* wide count tables (cumulative confirmed cases or deaths): one row per
  province, four id columns, then one cumulative count per day, the day
  named ``d_YYYY_MM_DD`` (Parquet) or ``M/d/yy`` (the public CSV layout);
* a long covariate table of policy and demographic measures per location
  and day;
* a feed of daily province reports as they arrive.

The readers never infer types. For the wide tables only the column *names*
are taken from the file footer (or CSV header); they are validated and a
schema is declared from them, so a misspelt day column fails the job with a
message instead of silently becoming a string column.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epiframe.functions.columns import nan_to_null
from epiframe.sources.csv_files import read_by_header, write_csv

# Id columns of the wide layout, in the names used by the Parquet tables and
# by the public CSV files.
WIDE_ID_COLUMNS = ["province_state", "country_region", "lat", "lon"]
CSV_ID_COLUMNS = {"Province/State": "province_state", "Country/Region": "country_region",
                  "Lat": "lat", "Long": "lon"}
WIDE_ID_TYPES = {"province_state": T.StringType(), "country_region": T.StringType(),
                 "lat": T.DoubleType(), "lon": T.DoubleType()}

# Time-varying measures: forward filled along each country's days.
DYNAMIC_MEASURES = ["stringency_index", "people_fully_vaccinated_per_hundred",
                    "new_tests_smoothed_per_thousand", "reproduction_rate"]
# Demographic measures: one value per location, imputed by median when missing.
STATIC_MEASURES = ["population", "population_density", "median_age", "aged_65_older",
                   "gdp_per_capita", "hospital_beds_per_thousand", "human_development_index"]

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("province_state", T.StringType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

_PARQUET_DAY = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")
_CSV_DAY = re.compile(r"^([1-9]\d?)/([1-9]\d?)/(\d{2})$")


class SchemaError(ValueError):
    """An input table does not have the columns the engine expects."""


def parse_day_column(name: str) -> dt.date | None:
    """The date a day column stands for, or None if the name is not a day."""
    m = _PARQUET_DAY.match(name)
    try:
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        m = _CSV_DAY.match(name)
        if m:
            return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, date) for every day column of a wide table, in column order."""
    return [(c, parse_day_column(c)) for c in df.columns if c not in WIDE_ID_COLUMNS]


def wide_counts_schema(columns: list[str], fmt: str = "parquet") -> T.StructType:
    """Declare the schema of a wide count table from its column names.

    Raises SchemaError naming every id column that is missing and every
    other column whose name is not a valid day in the form of the format.
    """
    form, shown = {"parquet": (_PARQUET_DAY, "d_YYYY_MM_DD"), "csv": (_CSV_DAY, "M/d/yy")}[fmt]
    missing = [c for c in WIDE_ID_COLUMNS if c not in columns]
    bad = [c for c in columns if c not in WIDE_ID_COLUMNS
           and not (form.match(c) and parse_day_column(c))]
    if missing or bad:
        parts = []
        if missing:
            parts.append("missing id columns: " + ", ".join(missing))
        if bad:
            parts.append(f"columns that are not days ({shown}): " + ", ".join(bad))
        raise SchemaError("wide count table rejected; " + "; ".join(parts))
    fields = [T.StructField(c, WIDE_ID_TYPES[c]) if c in WIDE_ID_TYPES
              else T.StructField(f"d_{parse_day_column(c):%Y_%m_%d}", T.LongType()) for c in columns]
    return T.StructType(fields)


def read_wide_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a wide cumulative-count table with a declared schema.

    Parquet: names come from the footers of all files, the declared schema is then
    imposed (the scan casts nothing it does not have to). CSV: names come
    from each file's own header line; the public id names are mapped to ours.
    Day columns are named d_YYYY_MM_DD; counts are longs, nulls stay null.
    """
    if fmt == "parquet":
        columns = spark.read.option("mergeSchema", True).parquet(path).columns
        schema = wide_counts_schema(columns)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_by_header(spark, path, lambda header: wide_counts_schema(
            [CSV_ID_COLUMNS.get(c, c) for c in header], "csv"))
    raise ValueError(f"unsupported format {fmt!r}")


def write_public_counts(wide: DataFrame, path: str) -> None:
    """Write a wide count table as public trackers do: CSV, with days named month/day/two-digit year."""
    public = {ours: name for name, ours in CSV_ID_COLUMNS.items()}
    days = {c: f"{d.month}/{d.day}/{d:%y}" for c, d in day_columns(wide)}
    write_csv(wide.toDF(*[public.get(c) or days[c] for c in wide.columns]), path)


def covariates_schema(columns: list[str], keep_all: bool = False) -> T.StructType:
    """Declare the covariate schema from the column names present.

    The key is a string location and a date; the known measures are
    doubles. Other columns are left out, or typed as strings when
    ``keep_all`` (a CSV schema must name every column in order). Raises
    SchemaError when a key column is missing.
    """
    missing = [k for k in ("location", "date") if k not in columns]
    if missing:
        raise SchemaError("covariate table rejected; missing key columns: " + ", ".join(missing))
    known = {"location": T.StringType(), "date": T.DateType(),
             **{m: T.DoubleType() for m in DYNAMIC_MEASURES + STATIC_MEASURES}}
    return T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in columns
                         if keep_all or c in known])


def read_covariates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the long covariate table: location, date and the known measures.

    Only the column names are taken from the files (all footers, or each header); the
    types are declared, so a column of an unexpected type fails the read
    instead of being inferred. Measures are doubles with NaN as null; a
    measure the file lacks is simply not output, and every other column is
    dropped. Repeated rows are kept.
    """
    if fmt == "parquet":
        schema = covariates_schema(spark.read.option("mergeSchema", True).parquet(path).columns)
        raw = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        raw = read_by_header(spark, path, lambda header: covariates_schema(header, keep_all=True))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    measures = [m for m in DYNAMIC_MEASURES + STATIC_MEASURES if m in raw.columns]
    return raw.select("location", "date", *[nan_to_null(m).alias(m) for m in measures])


def read_case_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the province report feed as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_case_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the province report feed as a stream of files in a folder or a file."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
