"""Building the country-day panel from wide counts and covariates.

The panel has one row per entity (country, compared exactly) and day. The
steps are small DataFrame transformations meant to be chained:

    unpivot_dates -> sum_subregions -> join_cases_deaths
    -> join_dynamic -> forward_fill -> join_static -> impute_median

Scale notes. Unpivoting is a narrow ``Generate`` (no shuffle). Summing
provinces shuffles on (entity, date) after a map-side partial sum, so a
country with a huge share of provinces is spread over its days and
pre-aggregated per input partition. The join of deaths onto cases uses the
same (entity, date) hash partitioning as both aggregates, so it adds no
exchange. Static covariates are one row per location; AQE turns that join
into a broadcast once it has measured the side. The medians are a single
global aggregate row, so broadcasting it is safe by construction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import (DATE, ENTITY, entity_window, interpolated_median,
                                        last_non_null)
from epiframe.sources.tables import DYNAMIC_MEASURES, STATIC_MEASURES, WIDE_ID_COLUMNS, day_columns


def unpivot_dates(wide: DataFrame, value_name: str = "value") -> DataFrame:
    """One row per input row and day column: id columns, date, value.

    Null cells give rows with a null value. The day list is known from the
    schema, so the dates are literals and the generator parses nothing per
    row. The generator is written as one ``stack`` expression: building a
    thousand-column expression through the Column API costs one round trip
    per column, while one SQL fragment is parsed once.
    """
    days = day_columns(wide)
    pairs = ", ".join(f"DATE'{d.isoformat()}', CAST(`{c}` AS BIGINT)" for c, d in days)
    generator = f"stack({len(days)}, {pairs}) AS ({DATE}, {value_name})"
    return wide.selectExpr(*WIDE_ID_COLUMNS, generator)


def count_corrections(wide: DataFrame, measure: str) -> DataFrame:
    """Per province: days whose cumulative count fell below the previous day's, and by how much.

    A cumulative series only grows, so a fall marks a later correction of
    an earlier report; the daily increments floor such days at 0. Each wide
    row already holds its province's whole series, so the days are compared
    inside the row with array functions: a narrow map with no unpivot and
    no shuffle, however many provinces a country has. A day is compared
    with the previous day column when both cells are present. Only
    provinces with at least one correction are returned; copies of a row
    collapse to one.
    """
    days = sorted(day_columns(wide), key=lambda cd: cd[1])
    if len(days) < 2:
        return wide.sparkSession.createDataFrame(
            [], "measure string, country_region string, province_state string, "
                "n_corrections long, largest_drop long, first_correction_date date, "
                "last_correction_date date")
    series = "array(" + ", ".join(f"CAST(`{c}` AS BIGINT)" for c, _ in days) + ")"
    dates = "array(" + ", ".join(f"DATE'{d.isoformat()}'" for _, d in days[1:]) + ")"
    n = len(days)
    drops = wide.selectExpr(
        "country_region", "province_state",
        f"zip_with(slice({series}, 1, {n - 1}), slice({series}, 2, {n - 1}), "
        "(prev, cur) -> prev - cur) AS drops",
        f"{dates} AS dates")
    fell = "transform(drops, d -> coalesce(d > 0, false))"
    return (drops.selectExpr(
        f"'{measure}' AS measure", "country_region", "province_state",
        "CAST(size(filter(drops, d -> d > 0)) AS BIGINT) AS n_corrections",
        "array_max(filter(drops, d -> d > 0)) AS largest_drop",
        f"element_at(dates, CAST(array_position({fell}, true) AS INT)) AS first_correction_date",
        f"element_at(dates, CAST(size(drops) - array_position(reverse({fell}), true) + 1 AS INT)) "
        "AS last_correction_date")
        .where("n_corrections > 0").dropDuplicates())


def sum_subregions(long_counts: DataFrame, value_name: str = "value",
                   out_name: str = "confirmed") -> DataFrame:
    """Sum province values to one cumulative value per country and day.

    Null cells are skipped and an all-null group gives 0. Rows without a
    country are dropped. Repeated province rows each count.
    """
    return (long_counts
            .where(F.col("country_region").isNotNull())
            .groupBy(F.col("country_region").alias(ENTITY), DATE)
            .agg(F.coalesce(F.sum(value_name), F.lit(0)).cast("long").alias(out_name)))


def country_counts(wide: DataFrame, out_name: str) -> DataFrame:
    """Wide province table to long country counts (unpivot, then sum)."""
    return sum_subregions(unpivot_dates(wide, "value"), "value", out_name)


def join_cases_deaths(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Attach country deaths to country cases; entities only in deaths drop out."""
    return cases.join(deaths, [ENTITY, DATE], "left").select(ENTITY, DATE, "confirmed", "deaths")


def count_differences(feed: DataFrame, wide: DataFrame) -> DataFrame:
    """Country-days on which two panels of counts disagree, with both sides' values.

    A day that only one side has is a difference; two nulls are equal.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(ENTITY, DATE, F.struct("confirmed", "deaths").alias(name))

    both = side(feed, "feed").join(side(wide, "wide"), [ENTITY, DATE], "full")
    return both.where(~F.col("feed").eqNullSafe(F.col("wide"))).select(
        ENTITY, DATE, *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("confirmed", "deaths") for s in ("feed", "wide")])


def dynamic_covariates(covariates: DataFrame) -> DataFrame:
    """location, date and the time-varying measures present, one row per distinct row."""
    measures = [m for m in DYNAMIC_MEASURES if m in covariates.columns]
    return covariates.select("location", DATE, *measures).dropDuplicates()


def static_covariates(covariates: DataFrame) -> DataFrame:
    """Per location, each demographic measure on its latest non-null date."""
    measures = [m for m in STATIC_MEASURES if m in covariates.columns]
    return (covariates.groupBy("location")
            .agg(*[last_non_null(m, DATE).alias(m) for m in measures]))


def join_dynamic(panel: DataFrame, dynamic: DataFrame) -> DataFrame:
    """Left-join the dynamic measures on exact name and date; no filling.

    The keys are renamed first so the join condition is unambiguous.
    """
    measures = [m for m in DYNAMIC_MEASURES if m in dynamic.columns]
    right = dynamic.select(F.col("location").alias(ENTITY), DATE, *measures)
    return panel.join(right, [ENTITY, DATE], "left")


def forward_fill(panel: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Carry each measure's last known value forward per entity; 0 before the first."""
    measures = measures or [m for m in DYNAMIC_MEASURES if m in panel.columns]
    upto = entity_window().rowsBetween(Window.unboundedPreceding, 0)
    filled = {m: F.coalesce(F.last(m, ignorenulls=True).over(upto), F.lit(0.0)) for m in measures}
    return panel.withColumns(filled)


def join_static(panel: DataFrame, static: DataFrame) -> DataFrame:
    """Left-join the demographic measures on exact name; no imputation."""
    measures = [m for m in STATIC_MEASURES if m in static.columns]
    right = static.select(F.col("location").alias(ENTITY), *measures)
    return panel.join(right, [ENTITY], "left")


def panel_medians(panel: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row: the exact median of each demographic measure over panel rows.

    The median is weighted by rows, so an entity with more days weighs
    more. Spark's exact percentile keeps a count per distinct value, and a
    static measure has about one distinct value per entity, so the
    aggregate stays small however many rows the panel has.
    """
    measures = measures or [m for m in STATIC_MEASURES if m in panel.columns]
    return panel.agg(*[interpolated_median(m).alias(f"__median_{m}") for m in measures])


def fill_with_medians(panel: DataFrame, medians: DataFrame) -> DataFrame:
    """Replace demographic nulls with the values of a one-row median table (broadcast)."""
    measures = [c[len("__median_"):] for c in medians.columns]
    filled = panel.crossJoin(F.broadcast(medians))
    return (filled.withColumns({m: F.coalesce(F.col(m), F.col(f"__median_{m}")) for m in measures})
            .drop(*medians.columns))


def impute_median(panel: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Fill each demographic null with the column's exact median over panel rows."""
    measures = measures or [m for m in STATIC_MEASURES if m in panel.columns]
    if not measures:
        return panel
    return fill_with_medians(panel, panel_medians(panel, measures))


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row: distinct entities, first and last date, rows."""
    return panel.agg(F.count_distinct(ENTITY).cast("long").alias("n_entities"),
                     F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
                     F.count(F.lit(1)).cast("long").alias("n_rows"))


PANEL_COLUMNS = [ENTITY, DATE, "confirmed", "deaths", *DYNAMIC_MEASURES, *STATIC_MEASURES]


def enrich_counts(counts: DataFrame, covariates: DataFrame,
                  medians: DataFrame | None = None) -> DataFrame:
    """Attach filled dynamic and imputed static covariates to country counts.

    ``medians`` (one row, as from ``panel_medians``) lets a caller impute a
    subset of entities with medians taken over the whole panel.
    """
    panel = forward_fill(join_dynamic(counts, dynamic_covariates(covariates)))
    panel = join_static(panel, static_covariates(covariates))
    panel = impute_median(panel) if medians is None else fill_with_medians(panel, medians)
    cols = [c for c in PANEL_COLUMNS if c in panel.columns]
    return panel.select(*cols)


def assemble_panel(confirmed_wide: DataFrame, deaths_wide: DataFrame,
                   covariates: DataFrame) -> DataFrame:
    """The enriched panel: country sums, deaths, filled dynamic and imputed static measures.

    Every country has a row for every day column, so a median over countries
    equals the one over panel rows, and the panel is not built twice for it.
    """
    cases = country_counts(confirmed_wide, "confirmed")
    deaths = country_counts(deaths_wide, "deaths")
    entities = confirmed_wide.select(F.col("country_region").alias(ENTITY)).distinct()
    medians = panel_medians(join_static(entities, static_covariates(covariates)))
    return enrich_counts(join_cases_deaths(cases, deaths), covariates, medians)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
