"""How warnings, vaccination and policy relate to the course of outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY, try_ratio


def early_warnings(series: DataFrame, peaks: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each wave, the first day of its rise with a high or critical risk label.

    The rise runs from the day with the lowest seven-day average since the
    previous peak (the latest of equal days) to the wave's own peak. Waves
    without a warning have null ``warning_date`` and ``lead_days``.
    """
    previous = F.lag(DATE).over(Window.partitionBy(ENTITY).orderBy("wave"))
    waves = peaks.select(ENTITY, "wave", F.col(DATE).alias("peak_date"), previous.alias("previous_peak"))
    since = F.col("previous_peak").isNull() | (F.col(DATE) >= F.col("previous_peak"))
    lowest = F.struct("cases_7d_avg", (-F.unix_date(DATE)).alias("later_first"))
    rises = (waves.join(series.select(ENTITY, DATE, "cases_7d_avg").where("cases_7d_avg is not null"), ENTITY)
             .where(since & (F.col(DATE) <= F.col("peak_date")))
             .groupBy(ENTITY, "wave", "peak_date").agg(F.min_by(DATE, lowest).alias("onset_date")))
    alarms = labelled.where("risk_label >= 2").select(F.col(ENTITY).alias("_entity"), F.col(DATE).alias("_day"))
    within = (F.col(ENTITY) == F.col("_entity")) & F.col("_day").between(F.col("onset_date"), F.col("peak_date"))
    return (rises.join(alarms, within, "left")
            .groupBy(ENTITY, "wave", "onset_date", "peak_date").agg(F.min("_day").alias("warning_date"))
            .withColumn("lead_days", F.date_diff("peak_date", "warning_date")))


def warning_summary(report: DataFrame) -> DataFrame:
    """One row: the number of waves, the share warned of and the median lead in days."""
    return report.agg(F.count("*").alias("n_waves"),
                      F.avg(F.col("warning_date").isNotNull().cast("int")).alias("share_warned"),
                      F.percentile("lead_days", F.lit(0.5)).alias("median_lead_days"))


def wave_severity(peaks: DataFrame, features: DataFrame, coverage: float = 60.0) -> DataFrame:
    """Per-million height of each wave, its change from the preceding wave, and vaccination at the peak."""
    at_peak = features.select(ENTITY, DATE, "cases_7d_avg", "population",
                              F.col("people_fully_vaccinated_per_hundred").alias("vaccination"))
    height = F.when(F.col("population").isNotNull(),
                    F.col("cases_7d_avg") / F.greatest("population", F.lit(1.0)) * 1e6)
    previous = F.lag("peak_per_million").over(Window.partitionBy(ENTITY).orderBy("wave"))
    return (peaks.select(ENTITY, "wave", DATE).join(at_peak, [ENTITY, DATE])
            .withColumn("peak_per_million", height)
            .select(ENTITY, "wave", F.col(DATE).alias("peak_date"), "peak_per_million", "vaccination",
                    (F.col("vaccination") > coverage).alias("high_coverage"),
                    (100 * (try_ratio(F.col("peak_per_million"), previous) - 1)).alias("change_pct")))


def severity_summary(report: DataFrame) -> DataFrame:
    """For high and lower coverage, the number of waves after the first and their mean change."""
    return (report.where("wave > 0").groupBy("high_coverage")
            .agg(F.count("*").alias("n_waves"), F.avg("change_pct").alias("mean_change_pct")))


def policy_lag(covariates: DataFrame, features: DataFrame, days: int = 28) -> DataFrame:
    """Mean change of the Rt proxy 1 to ``days`` days after policy was tightened.

    A tightening is a reported stringency above the location's latest earlier
    one. It counts for a lag if the Rt proxy is known on both days. Lags
    without such an event have a row with 0 events.
    """
    reported = covariates.where("stringency_index is not null").select(
        F.col("location").alias(ENTITY), DATE, "stringency_index").distinct()
    before = F.lag("stringency_index").over(Window.partitionBy(ENTITY).orderBy(DATE))
    tightened = reported.withColumn("before", before).where("stringency_index > before").select(ENTITY, DATE)
    rt = features.where("rt_proxy is not null").select(ENTITY, DATE, "rt_proxy")
    later = (tightened.join(rt, [ENTITY, DATE]).withColumnRenamed("rt_proxy", "rt_then")
             .withColumn("lag_days", F.explode(F.sequence(F.lit(1), F.lit(days))))
             .withColumn(DATE, F.date_add(DATE, F.col("lag_days"))))
    change = F.col("rt_proxy") - F.col("rt_then")
    found = later.join(rt, [ENTITY, DATE]).groupBy("lag_days").agg(
        F.count("*").alias("n_events"), F.avg(change).alias("mean_rt_change"),
        F.avg((change < 0).cast("int")).alias("share_falling"))
    lags = covariates.sparkSession.range(1, days + 1).select(F.col("id").cast("int").alias("lag_days"))
    return lags.join(found, "lag_days", "left").withColumn("n_events", F.coalesce("n_events", F.lit(0).cast("long")))
