"""Per-entity summaries, distributions and top-k reports over the panels.

Aggregates run on the entity key, which the feature windows already
hash-partitioned the data by, so Spark reuses that partitioning instead of
shuffling again. Reports that pick a handful of entities use an ordered
limit (``TakeOrderedAndProject``) and then a semi join against a side
whose size is bounded by that limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY, clip, interpolated_median, last_non_null
from epiframe.operators.indicators import MODEL_FEATURES

TRAIN_CUTOFF = "2022-01-01"


def last_known_values(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per entity, each column's value on its latest date where it is non-null."""
    columns = columns or ["confirmed", "deaths", "cases_7d_avg", "cfr", "rt_proxy",
                          "growth_rate_7d", "population"]
    return features.groupBy(ENTITY).agg(*[last_non_null(c, DATE).alias(c) for c in columns])


def latest_population(panel: DataFrame) -> DataFrame:
    """entity, population: the latest non-null population of each entity."""
    return panel.groupBy(ENTITY).agg(last_non_null("population", DATE).alias("population"))


def recent_history(features: DataFrame, rows: int = 90) -> DataFrame:
    """The ``rows`` latest rows of each entity (planned as a per-group limit)."""
    w = Window.partitionBy(ENTITY).orderBy(F.col(DATE).desc())
    return (features.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= rows)
            .select(ENTITY, DATE, "confirmed"))


def top_entities(per_entity: DataFrame, value_col: str, n: int) -> DataFrame:
    """The n entities with the largest value, ties by entity ascending."""
    return (per_entity.orderBy(F.col(value_col).desc_nulls_last(), F.col(ENTITY).asc())
            .limit(n).select(ENTITY))


def top_case_trends(features: DataFrame, entities: list[str] | None = None, n: int = 4) -> DataFrame:
    """Seven-day average series of the given entities, by default the n with the largest max confirmed."""
    if entities is not None:
        chosen = features.sparkSession.createDataFrame([(e,) for e in dict.fromkeys(entities)],
                                                       f"{ENTITY} string")
    else:
        chosen = top_entities(features.groupBy(ENTITY).agg(F.max("confirmed").alias("peak")),
                              "peak", n)
    return (features.join(F.broadcast(chosen), ENTITY, "left_semi")
            .select(ENTITY, DATE, "cases_7d_avg"))


def top_cumulative_trends(features: DataFrame, n: int = 10) -> DataFrame:
    """Cumulative series of the n entities with the largest last known confirmed."""
    last = last_known_values(features, ["confirmed"])
    chosen = top_entities(last, "confirmed", n)
    return features.join(F.broadcast(chosen), ENTITY, "left_semi").select(ENTITY, DATE, "confirmed")


def equal_width_histogram(values: DataFrame, x_col: str, bins: int,
                          median_col: str | None = None, median_name: str = "median") -> DataFrame:
    """Counts of x in ``bins`` equal-width bins over [min x, max x], with a median.

    Bin i covers [lower, upper); the last bin also holds the maximum. A zero
    range is widened by 0.5 on each side. The median (of ``median_col``,
    default x) is repeated on every row. No rows when there is no value.
    The statistics are one aggregate row, broadcast to the bin rows.
    """
    spark = values.sparkSession
    x = F.col(x_col)
    med = F.col(median_col) if median_col else x
    stats = values.agg(F.min(x).alias("__lo0"), F.max(x).alias("__hi0"),
                       interpolated_median(med).alias(median_name))
    stats = stats.where(F.col("__lo0").isNotNull()).select(
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
        median_name)
    stats = F.broadcast(stats)
    width = (F.col("__hi") - F.col("__lo")) / bins
    raw_bin = F.floor((x - F.col("__lo")) / width).cast("int") + 1
    counted = (values.select(x_col).where(x.isNotNull()).crossJoin(stats)
               .select(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(stats)
    return (grid.join(counted, "bin", "left")
            .select("bin",
                    (F.col("__lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("__hi"))
                    .otherwise(F.col("__lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col(median_name).cast("double").alias(median_name))
            .orderBy("bin"))


def cfr_distribution(last_known: DataFrame, min_confirmed: int = 10000, bins: int = 40) -> DataFrame:
    """Histogram of 100*cfr over entities with enough cases and a positive cfr."""
    x = (last_known.where((F.col("confirmed") > min_confirmed) & (F.col("cfr") > 0))
         .select((F.col("cfr") * 100).alias("x")))
    return equal_width_histogram(x, "x", bins, median_name="median_pct")


PROFILE_MEASURES = ["peak_growth_rate", "avg_rt", "max_cases_7d_avg", "total_confirmed",
                    "avg_stringency", "avg_vaccination", "population_density", "median_age",
                    "population"]


def profile_measures(features: DataFrame) -> DataFrame:
    """One row per entity with peaks, means and latest demographics; complete rows only."""
    prof = features.groupBy(ENTITY).agg(
        F.max("growth_rate_7d").alias("peak_growth_rate"),
        F.avg("rt_proxy").alias("avg_rt"),
        F.max("cases_7d_avg").alias("max_cases_7d_avg"),
        F.max("confirmed").cast("long").alias("total_confirmed"),
        F.avg("stringency_index").alias("avg_stringency"),
        F.avg("people_fully_vaccinated_per_hundred").alias("avg_vaccination"),
        last_non_null("population_density", DATE).alias("population_density"),
        last_non_null("median_age", DATE).alias("median_age"),
        last_non_null("population", DATE).alias("population"),
    )
    return prof.dropna(subset=PROFILE_MEASURES)


def per_capita_burden(profiles: DataFrame) -> DataFrame:
    """Cases per million and peak seven-day cases per million, clipped."""
    pop1 = F.col("population") + 1
    return profiles.withColumns({
        "cases_per_million": clip(F.col("total_confirmed") / pop1 * 1e6, 0.0, 1e6),
        "peak_cases_per_million": clip(F.col("max_cases_7d_avg") / pop1 * 1e6, 0.0, 1e5),
    })


def entity_profiles(features: DataFrame) -> DataFrame:
    return per_capita_burden(profile_measures(features))


CORRELATION_FACTORS = ["cases_per_million", "avg_vaccination", "avg_stringency",
                       "population_density", "median_age", "avg_rt", "peak_growth_rate"]


def factor_correlations(profiles: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of factors; null when either is constant.

    Profiles are complete, so one variance per factor and one covariance per
    unordered pair are all there is to aggregate.
    """
    factors = factors or CORRELATION_FACTORS
    pairs = [(a, b) for i, a in enumerate(factors) for b in factors[i + 1:]]
    moments = profiles.agg(*[F.var_pop(c).alias(f"v_{c}") for c in factors],
                           *[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs])
    spread = lambda c: F.col(f"v_{c}")
    r = {(c, c): F.when(spread(c) > 0, F.lit(1.0)) for c in factors}
    for a, b in pairs:
        both = (spread(a) > 0) & (spread(b) > 0)
        r[a, b] = r[b, a] = F.when(both, clip(F.col(f"{a}__{b}") / F.sqrt(spread(a) * spread(b)), -1.0, 1.0))
    cells = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r[a, b].alias("r")) for a in factors for b in factors]
    return moments.select(F.inline(F.array(*cells)))


CLUSTER_MEASURES = ["peak_growth_rate", "avg_rt", "cases_per_million", "peak_cases_per_million",
                    "avg_stringency", "avg_vaccination", "population_density", "median_age"]


def standardize_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    return df.agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns],
                  *[F.stddev_pop(c).alias(f"__sd_{c}") for c in columns])


def apply_standardize(df: DataFrame, stats: DataFrame, columns: list[str],
                      prefix: str = "z_") -> DataFrame:
    """z = (x - mean)/sd with given statistics; 0 where sd is 0."""
    joined = df.crossJoin(F.broadcast(stats))
    z = {f"{prefix}{c}": F.when(F.col(f"__sd_{c}") == 0, F.lit(0.0))
         .otherwise((F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}")) for c in columns}
    return joined.withColumns(z).drop(*stats.columns)


def standardize(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Z-scores with the population standard deviation (divide by n)."""
    columns = columns or CLUSTER_MEASURES
    stats = standardize_stats(profiles, columns)
    return apply_standardize(profiles, stats, columns).select(ENTITY, *[f"z_{c}" for c in columns])


def model_frame(labelled: DataFrame, features: list[str] | None = None,
                min_confirmed: int = 100) -> DataFrame:
    """Complete-case rows for regression and for classification, tagged by frame."""
    features = features or MODEL_FEATURES
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    reg = (labelled.where(complete & F.col("target_7d").isNotNull()
                          & (F.col("confirmed") > min_confirmed))
           .withColumn("frame", F.lit("regression")))
    cls = labelled.where(complete).withColumn("frame", F.lit("classification"))
    return reg.unionByName(cls)


def time_split(frame: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Tag each row 'train' (date before the cutoff) or 'test'."""
    return frame.withColumn("split", F.when(F.col(DATE) < F.lit(cutoff).cast("date"), "train")
                            .otherwise("test"))


def attach_population(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Attach each entity's latest non-null population; keep positive ones."""
    pop = latest_population(panel)
    return (rows.drop("population").join(pop, ENTITY, "inner")
            .where(F.col("population") > 0))

