"""Time-series indicators over the country-day panel.

Every offset counts rows of one entity in date order, not calendar days;
on a gap-free panel the two agree. All window columns share one window
specification, so Spark plans a single exchange on the entity and a single
sort for the whole feature block. One entity is at most a few thousand
days, so each window partition stays small however many entities there
are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY, clip, entity_window, floor_zero

LAGS = (1, 3, 7, 14)
FEATURE_COLUMNS = ["new_cases", "new_deaths", "cases_7d_avg", "deaths_7d_avg",
                   "cases_lag_1d", "cases_lag_3d", "cases_lag_7d", "cases_lag_14d",
                   "growth_rate_7d", "doubling_time", "cfr", "rt_proxy",
                   "day_of_week", "month", "target_7d", "target_14d"]

# The 21 model features, in the order models see them.
MODEL_FEATURES = [
    "confirmed", "new_cases", "cases_7d_avg", "cases_lag_1d", "cases_lag_3d",
    "cases_lag_7d", "cases_lag_14d", "growth_rate_7d", "doubling_time", "rt_proxy", "cfr",
    "day_of_week", "month", "stringency_index", "people_fully_vaccinated_per_hundred",
    "new_tests_smoothed_per_thousand", "population_density", "median_age", "aged_65_older",
    "hospital_beds_per_thousand", "gdp_per_capita",
]


def daily_increments(panel: DataFrame) -> DataFrame:
    """new_cases/new_deaths: first difference floored at 0, null on the first row."""
    w = entity_window()
    return panel.withColumns({
        "new_cases": floor_zero(F.col("confirmed") - F.lag("confirmed").over(w)).cast("long"),
        "new_deaths": floor_zero(F.col("deaths") - F.lag("deaths").over(w)).cast("long"),
    })


def rolling_average(df: DataFrame, window_rows: int = 7) -> DataFrame:
    """Mean of the non-null increments over this row and the previous six."""
    frame = entity_window().rowsBetween(-(window_rows - 1), 0)
    return df.withColumns({
        "cases_7d_avg": F.avg("new_cases").over(frame),
        "deaths_7d_avg": F.avg("new_deaths").over(frame),
    })


def lag_features(df: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """new_cases of the row n rows earlier, for each n."""
    w = entity_window()
    return df.withColumns({f"cases_lag_{n}d": F.lag("new_cases", n).over(w) for n in lags})


def _prev7(df: DataFrame):
    return F.lag("cases_7d_avg", 7).over(entity_window())


def growth_rate(df: DataFrame) -> DataFrame:
    """(avg7 - prev7)/(prev7 + 1) clipped to [-1, 10]; prev7 is avg7 seven rows back."""
    prev7 = _prev7(df)
    return df.withColumn("growth_rate_7d",
                         clip((F.col("cases_7d_avg") - prev7) / (prev7 + 1), -1.0, 10.0))


def rt_proxy(df: DataFrame) -> DataFrame:
    """avg7/(prev7 + 1) clipped to [0, 5]."""
    prev7 = _prev7(df)
    return df.withColumn("rt_proxy", clip(F.col("cases_7d_avg") / (prev7 + 1), 0.0, 5.0))


def growth_and_rt(df: DataFrame) -> DataFrame:
    """Both indicators over one shared seven-row lag of the average."""
    df = df.withColumn("__prev7", F.lag("cases_7d_avg", 7).over(entity_window()))
    avg7, prev7 = F.col("cases_7d_avg"), F.col("__prev7")
    return (df.withColumns({
        "growth_rate_7d": clip((avg7 - prev7) / (prev7 + 1), -1.0, 10.0),
        "rt_proxy": clip(avg7 / (prev7 + 1), 0.0, 5.0),
    }).drop("__prev7"))


def doubling_time(df: DataFrame) -> DataFrame:
    """Days to double at the current daily growth g, clipped to [1, 365].

    g = confirmed/previous - 1 clipped to [0, 2]. Growth from 0 to a
    positive count is unbounded and so clips to 2 (doubling time 1); 0 to 0
    and the first row have no growth. Without growth (g = 0 or null) the
    doubling time is null. The branch on a zero denominator is explicit:
    ANSI division would fail and ``try_divide`` would give null.
    """
    prev = F.lag("confirmed").over(entity_window())
    cur = F.col("confirmed")
    g = (F.when(prev.isNull(), F.lit(None).cast("double"))
         .when(prev == 0, F.when(cur > 0, F.lit(2.0)).otherwise(F.lit(None).cast("double")))
         .otherwise(clip(cur / prev - 1.0, 0.0, 2.0)))
    df = df.withColumn("__g", g)
    return (df.withColumn("doubling_time",
                          F.when(F.col("__g") > 0,
                                 clip(F.lit(math.log(2.0)) / F.log1p(F.col("__g")), 1.0, 365.0)))
            .drop("__g"))


def fatality_ratio(df: DataFrame) -> DataFrame:
    """deaths/(confirmed + 1) clipped to [0, 0.3]; null when deaths is null."""
    return df.withColumn("cfr", clip(F.col("deaths") / (F.col("confirmed") + 1), 0.0, 0.3))


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday with Monday 0 (``weekday``, not ``dayofweek``) and month 1..12."""
    return df.withColumns({"day_of_week": F.weekday(DATE).cast("int"),
                           "month": F.month(DATE).cast("int")})


def lead_targets(df: DataFrame) -> DataFrame:
    """Cumulative confirmed 7 and 14 rows ahead."""
    w = entity_window()
    return df.withColumns({"target_7d": F.lead("confirmed", 7).over(w).cast("long"),
                           "target_14d": F.lead("confirmed", 14).over(w).cast("long")})


def days_since_threshold(df: DataFrame, threshold: int = 100,
                         out: str = "days_since_100") -> DataFrame:
    """Rows since the first row with confirmed >= threshold; 0 throughout if never."""
    w = entity_window()
    whole = Window.partitionBy(ENTITY)
    df = df.withColumn("__rn", F.row_number().over(w))
    first = F.min(F.when(F.col("confirmed") >= threshold, F.col("__rn"))).over(whole)
    return (df.withColumn(out, F.coalesce(F.col("__rn") - first, F.lit(0)).cast("int"))
            .drop("__rn"))


def trim_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without a 14-row lag or a 7-row-ahead target."""
    return df.where(F.col("cases_lag_14d").isNotNull() & F.col("target_7d").isNotNull())


def add_features(panel: DataFrame, trim: bool = True) -> DataFrame:
    """All indicators on the untrimmed panel, then (optionally) the trim.

    ``trim=False`` keeps the true last days, for scoring the present.
    """
    df = daily_increments(panel)
    df = rolling_average(df)
    df = lag_features(df)
    df = growth_and_rt(df)
    df = doubling_time(df)
    df = fatality_ratio(df)
    df = calendar_features(df)
    df = lead_targets(df)
    df = df.select(*panel.columns, *FEATURE_COLUMNS)
    return trim_incomplete(df) if trim else df


def outbreak_series(features: DataFrame, threshold: int = 100) -> DataFrame:
    """Rows with confirmed > threshold, numbered per entity from 0 in date order."""
    kept = features.where(F.col("confirmed") > threshold)
    return kept.withColumn("t", (F.row_number().over(entity_window()) - 1).cast("int"))


def smoothed_rt(features: DataFrame, threshold: int = 1000, window_rows: int = 14) -> DataFrame:
    """Mean Rt proxy over this and the 13 earlier kept rows; null unless all 14 exist.

    Rows above the case threshold are kept first, so the window counts
    kept rows only.
    """
    kept = features.where(F.col("confirmed") > threshold)
    frame = entity_window().rowsBetween(-(window_rows - 1), 0)
    return kept.select(ENTITY, DATE, F.when(F.count("rt_proxy").over(frame) == window_rows,
                                            F.avg("rt_proxy").over(frame)).alias("rt_smoothed"))
