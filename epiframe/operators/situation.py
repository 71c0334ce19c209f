"""Situation reports: weekly totals by region, quiet places beside surging ones, and how far deaths trail cases."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY, clip, last_non_null
from epiframe.sources.tables import day_columns

EARTH_KM = 6371.0
PLACE = ["province_state", "country_region"]
PLACE_COLUMNS = [*PLACE, "lat", "lon"]
WEEKS_SCHEMA = ("province_state string, country_region string, lat double, lon double, "
                "cases array<long>, previous array<long>")
NEARBY_SCHEMA = ("province_state string, country_region string, cases array<long>, previous array<long>, "
                 "n_nearby long, nearby_cases array<long>, nearby_previous array<long>")
SPREAD_SCHEMA = ("province_state string, country_region string, week_end date, cases long, growth double, "
                 "n_nearby long, nearby_cases long, nearby_growth double, alert boolean")


def _change(now: Column, before: Column) -> Column:
    return (now - before) / (before + 1)


def weekly_report(daily: DataFrame, covariates: DataFrame) -> DataFrame:
    """New cases and deaths of each full week (Monday to Sunday) by country, by continent and worldwide.

    ``daily`` has entity, date, new_cases, new_deaths and population;
    ``covariates`` names each location's continent, by its latest row that has
    one. Countries without any are 'Unassigned'. Larger regions are summed from
    the countries' weeks, so all levels agree.
    """
    sunday = F.date_add(F.next_day(DATE, "Mon"), -1)
    continents = covariates.groupBy(F.col("location").alias(ENTITY)).agg(last_non_null("continent", DATE).alias("continent"))
    full = daily.select(DATE).distinct().groupBy(sunday.alias("week_end")).count().where("count = 7").select("week_end")
    weeks = (daily.groupBy(ENTITY, sunday.alias("week_end"))
             .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
                  last_non_null("population", DATE).alias("population"))
             .join(full, "week_end").join(continents, ENTITY, "left"))
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
        ("country", F.col(ENTITY)), ("continent", F.coalesce("continent", F.lit("Unassigned"))), ("world", F.lit("World")))]))
    report = (weeks.withColumn("region", levels).groupBy("week_end", "region.level", "region.name")
              .agg(*[F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "population")]))
    before = F.lag("new_cases").over(Window.partitionBy("level", "name").orderBy("week_end"))
    per_million = F.when(F.col("population").isNotNull(), F.col("new_cases") / F.greatest("population", F.lit(1.0)) * 1e6)
    return report.select("week_end", "level", "name", "new_cases", "new_deaths", per_million.alias("cases_per_million"),
                         (100 * _change(F.col("new_cases"), before)).alias("change_pct"))


def week_ends(places: DataFrame) -> list[dt.date]:
    """The last day of a wide table and every seventh day before it that has a column."""
    days = sorted(d for _, d in day_columns(places))
    return [d for d in days if (days[-1] - d).days % 7 == 0]


def weekly_counts(places: DataFrame) -> DataFrame:
    """Cases of each place in the weeks that end with the last day, and in the week before, as one array each.

    A missing count takes the latest earlier one. A wide row holds its whole
    series, so no rows move. The arrays stand for the days of ``week_ends`` from the third on.
    """
    days = sorted(day_columns(places), key=lambda cd: cd[1])
    wanted = set(week_ends(places))
    ends = [i for i, (_, d) in enumerate(days) if d in wanted]

    def weeks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("series").flatten()
            known = counts.is_valid().to_numpy(zero_copy_only=False).reshape(-1, len(days))
            latest = np.maximum.accumulate(np.where(known, np.arange(len(days)), -1), axis=1)[:, ends]
            totals = np.take_along_axis(counts.fill_null(0).to_numpy().reshape(-1, len(days)), np.maximum(latest, 0), axis=1)
            new = np.maximum(np.diff(np.where(latest < 0, 0, totals), axis=1), 0)
            columns = [*(batch.column(c) for c in PLACE_COLUMNS), _lists(new[:, 1:]), _lists(new[:, :-1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*PLACE_COLUMNS, "cases", "previous"])

    series = F.array(*[F.col(c).cast("long") for c, _ in days]).alias("series")
    return places.select(*PLACE_COLUMNS, series).mapInArrow(weeks, WEEKS_SCHEMA)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)


def sums_nearby(weeks: DataFrame, km: float) -> DataFrame:
    """Beside each place's weekly cases, their sums over the other places at most ``km`` apart on the globe.

    Places meet only in cells of the sphere about as wide as the distance: each
    place goes to its own cell and those around it that hold places. Cells are
    cut from the cube around the globe, so there is no seam at the date line
    and no narrowing at the poles. Within a cell, a block of places at a time
    is compared with all that came there, and pairs are never written out.
    Sums are exact up to 2^53.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    chord = max(2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)), 1.0)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    own = F.struct(*[F.floor(EARTH_KM * v / chord).alias(c) for c, v in axes.items()])
    at = weeks.withColumn("own", own)
    sent = at
    for c in axes:
        sent = sent.withColumn(c, F.explode(F.array(*[F.col(f"own.{c}") + step for step in (-1, 0, 1)])))
    cell = F.struct(*axes)
    sent = (sent.join(at.select("own.*").distinct(), list(axes), "left_semi")
            .select(*axes, (cell == F.col("own")).alias("home"), *PLACE_COLUMNS, "cases", "previous"))

    def sums(group: pa.Table) -> pa.Table:
        home = np.flatnonzero(group["home"].to_numpy())
        lat, lon = (np.radians(group[c].to_numpy()) for c in ("lat", "lon"))
        counts = np.hstack([_matrix(group["cases"]), _matrix(group["previous"])])
        near, total = np.empty(len(home), np.int64), np.empty((len(home), counts.shape[1]), np.int64)
        block = max(1, 4_000_000 // len(lat))
        for start in range(0, len(home), block):
            rows = home[start:start + block]
            angle = (np.sin((lat[rows, None] - lat) / 2) ** 2
                     + np.cos(lat[rows, None]) * np.cos(lat) * np.sin((lon[rows, None] - lon) / 2) ** 2)
            close = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(angle, 1.0))) <= km
            close[np.arange(len(rows)), rows] = False
            near[start:start + block] = close.sum(axis=1)
            total[start:start + block] = close.astype(np.float64) @ counts
        cases, previous = np.hsplit(total, 2)
        found = group.select([*PLACE, "cases", "previous"]).take(home)
        return (found.append_column("n_nearby", pa.array(near)).append_column("nearby_cases", _lists(cases))
                .append_column("nearby_previous", _lists(previous)))

    return sent.groupBy(*axes).applyInArrow(sums, NEARBY_SCHEMA)


def spread_watch(wide: DataFrame, km: float = 1000.0) -> DataFrame:
    """Growth of each place's weekly cases beside that of the places within ``km``.

    ``alert`` marks places where cases are still quiet (growth of at most 0.05)
    while they surge nearby (growth above 0.5). Places without a position are
    left out.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    ends = week_ends(wide)[2:]
    if not ends:
        return wide.sparkSession.createDataFrame([], SPREAD_SCHEMA)
    weeks = sums_nearby(weekly_counts(wide.where(located)).dropDuplicates(PLACE), km)
    columns = ["cases", "previous", "nearby_cases", "nearby_previous"]
    dates = F.array(*[F.lit(d) for d in ends]).alias("week_end")
    rows = weeks.select(*PLACE, "n_nearby", dates, *columns).select(
        *PLACE, "n_nearby", F.inline(F.arrays_zip("week_end", *columns)))
    growth = lambda now, before: clip(_change(F.col(now), F.col(before)), -1.0, 10.0)
    return (rows.select(*PLACE, "week_end", "cases", growth("cases", "previous").alias("growth"), "n_nearby", "nearby_cases",
                        growth("nearby_cases", "nearby_previous").alias("nearby_growth"))
            .withColumn("alert", (F.col("growth") <= 0.05) & (F.col("nearby_growth") > 0.5)))


def death_delays(averages: DataFrame, longest: int = 42) -> DataFrame:
    """By how many days deaths trail cases in each country: the delay with the highest correlation.

    Of delays within 1e-9 of the highest, the smallest counts. Nulls where no
    delay has a correlation.
    """
    days = Window.partitionBy(ENTITY).orderBy(DATE)
    later = F.array(*[F.lead("deaths_7d_avg", n).over(days) for n in range(longest + 1)])
    pairs = (averages.select(ENTITY, F.col("cases_7d_avg").alias("x"), later.alias("later"))
             .select(ENTITY, "x", F.posexplode("later").alias("delay_days", "y")))
    spread = F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x"))
    fits = pairs.groupBy(ENTITY, "delay_days").agg(F.when(spread > 0, F.regr_sxy("y", "x") / spread).alias("correlation"))
    highest = fits.groupBy(ENTITY).agg(F.max("correlation").alias("highest"))
    best = F.min(F.when(F.col("correlation") >= F.col("highest") - 1e-9, F.struct("delay_days", "correlation")))
    return fits.join(highest, ENTITY).groupBy(ENTITY).agg(best.alias("best")).select(ENTITY, "best.*")


def delay_adjusted_fatality(averages: DataFrame, static: DataFrame) -> DataFrame:
    """Fatality ratio of each country on the last day, as reported and with cases taken from when deaths began.

    ``averages`` has counts and 7-day averages, ``static`` each location's median age.
    """
    last = averages.groupBy(ENTITY).agg(F.max(DATE).alias(DATE))
    now = averages.join(last, [ENTITY, DATE]).select(ENTITY, DATE, "confirmed", "deaths").join(death_delays(averages), ENTITY)
    then = averages.select(ENTITY, F.col(DATE).alias("day"), F.col("confirmed").alias("then_confirmed"))
    ratio = lambda cases: clip(F.col("deaths") / (F.col(cases) + 1), 0.0, 0.3)
    return (now.withColumn("day", F.date_sub(DATE, F.col("delay_days"))).join(then, [ENTITY, "day"], "left")
            .join(static.select(F.col("location").alias(ENTITY), "median_age"), ENTITY, "left")
            .select(ENTITY, F.col("delay_days").cast("int").alias("delay_days"), "correlation", ratio("confirmed").alias("cfr"),
                    ratio("then_confirmed").alias("adjusted_cfr"), "median_age", (F.col("median_age") > 40).alias("older")))


def age_comparison(fatality: DataFrame) -> DataFrame:
    """Mean adjusted fatality of older and of younger countries, and the first over the second."""
    mean = lambda older: F.avg(F.when(F.col("older") == older, F.col("adjusted_cfr")))
    means = fatality.agg(mean(True).alias("older"), mean(False).alias("younger"))
    return means.withColumn("ratio", F.when(F.col("younger") > 0, F.col("older") / F.col("younger")))
