"""Rule-based outbreak risk scoring.

A row earns one point for each threshold it strictly exceeds in three
groups: the Rt proxy, the weekly growth rate, and seven-day cases per
million inhabitants. A missing input scores 0 in its group (a null
population counts as missing). Points map to four labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Point thresholds, each strictly exceeded, per group.
RT_THRESHOLDS = (1.0, 1.5, 2.0)
GROWTH_THRESHOLDS = (0.05, 0.2, 0.5)
PER_MILLION_THRESHOLDS = (20.0, 100.0, 500.0)

# Label number and text for each band of points: 0-1, 2-4, 5-6, 7-9.
RISK_LABELS = ["Low", "Medium", "High", "Critical"]


def _points(c: Column, thresholds: tuple[float, ...]) -> Column:
    return sum((F.when(c > F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))


def per_million(avg7: Column, population: Column) -> Column:
    """Seven-day cases per million; null when either input is null."""
    return F.when(population.isNull(), F.lit(None).cast("double")).otherwise(
        avg7 / F.greatest(population, F.lit(1.0)) * 1e6)


def risk_points(rt: Column, growth: Column, avg7: Column, population: Column) -> Column:
    return (_points(rt, RT_THRESHOLDS) + _points(growth, GROWTH_THRESHOLDS)
            + _points(per_million(avg7, population), PER_MILLION_THRESHOLDS)).cast("int")


def label_of_points(points: Column) -> Column:
    return (F.when(points <= 1, 0).when(points <= 4, 1).when(points <= 6, 2)
            .otherwise(3)).cast("int")


def label_text(label: Column) -> Column:
    """Text of a label number; null for anything else."""
    return F.element_at(F.array(*[F.lit(t) for t in RISK_LABELS]), label + 1)


def add_risk_labels(df: DataFrame) -> DataFrame:
    """Add risk_points, risk_label and risk_label_text to a feature panel.

    A column the frame lacks entirely takes a neutral default (Rt 1,
    growth 0, average 0, population one million); a null value in a
    present column scores 0 instead.
    """
    cols = set(df.columns)
    rt = F.col("rt_proxy") if "rt_proxy" in cols else F.lit(1.0)
    growth = F.col("growth_rate_7d") if "growth_rate_7d" in cols else F.lit(0.0)
    avg7 = F.col("cases_7d_avg") if "cases_7d_avg" in cols else F.lit(0.0)
    pop = F.col("population") if "population" in cols else F.lit(1e6)
    df = df.withColumn("risk_points", risk_points(rt, growth, avg7, pop))
    df = df.withColumn("risk_label", label_of_points(F.col("risk_points")))
    return df.withColumn("risk_label_text", label_text(F.col("risk_label")))


def count_labels(df: DataFrame, label_col: str = "risk_label") -> DataFrame:
    """Rows per label, all four labels listed (0 when absent)."""
    spark = df.sparkSession
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(RISK_LABELS)],
                                   "risk_label int, risk_label_text string")
    counts = df.groupBy(F.col(label_col).alias("risk_label")).agg(F.count(F.lit(1)).alias("n"))
    return (labels.join(F.broadcast(counts), "risk_label", "left")
            .select("risk_label", "risk_label_text",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("risk_label"))


def risk_by_date(df: DataFrame) -> DataFrame:
    """Entities per label on each date, one zero-filled column per label.

    The labelled panel has one row per entity and date, so counting rows
    counts entities; a conditional count needs no distinct aggregation.
    """
    names = [t.lower() for t in RISK_LABELS]
    return (df.groupBy("date")
            .agg(*[F.count(F.when(F.col("risk_label") == i, F.lit(1))).cast("long").alias(n)
                   for i, n in enumerate(names)]))
