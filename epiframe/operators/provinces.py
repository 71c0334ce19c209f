"""Next week's new cases of every province, by one model learned over all of them.

Weekly case numbers grow and fall by factors, so the model is linear in their
logarithms: it carries a province's recent trend forward at any size, which
trees can't do beyond the counts they were trained on. All features of a day
come from that day and earlier ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE
from epiframe.operators.panel import unpivot_dates

PROVINCE = ["country_region", "province_state"]
WEEK = 7
WEEKS = 4  # weeks of history that the model sees
FEATURES = [f"week_{i}" for i in range(WEEKS)] + ["total"]


def province_series(wide: DataFrame) -> DataFrame:
    """Daily cumulative counts of each named province, gaps filled with the latest earlier count (0 before the first).

    Adds the logarithms that the model sees, and ``cases_next_7d``, null in the last week.
    """
    days = Window.partitionBy(*PROVINCE).orderBy(DATE)
    counts = (unpivot_dates(wide.where("province_state is not null").dropDuplicates(PROVINCE), "confirmed")
              .select(*PROVINCE, DATE, F.coalesce(F.last("confirmed", ignorenulls=True).over(
                  days.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("confirmed")))
    before = lambda weeks: F.coalesce(F.lag("confirmed", weeks * WEEK).over(days), F.lit(0)) if weeks else F.col("confirmed")
    logs = {f"week_{i}": F.log1p(F.greatest(before(i) - before(i + 1), F.lit(0))) for i in range(WEEKS)}
    return counts.withColumns(logs | {
        "total": F.log1p(F.greatest("confirmed", F.lit(0))),
        "cases_next_7d": F.greatest(F.lead("confirmed", WEEK).over(days) - F.col("confirmed"), F.lit(0))}).withColumn(
        "cases_next_7d", F.when(F.lead("confirmed", WEEK).over(days).isNotNull(), F.col("cases_next_7d")))


def fit_outlook(series: DataFrame, before: str) -> PipelineModel:
    """Learn from all days whose following week ends before a date."""
    train = series.where(F.date_add(DATE, WEEK) < F.lit(before).cast("date")).withColumn("target", F.log1p("cases_next_7d"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="target", predictionCol="log_cases", regParam=1e-6)]).fit(train)


def predict_outlook(series: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted cases of the coming week, and the province's share of its country's on that day."""
    scored = model.transform(series).withColumn("prediction", F.greatest(F.expm1("log_cases"), F.lit(0.0)))
    country = F.sum("prediction").over(Window.partitionBy("country_region", DATE))
    return scored.withColumn("share", F.when(country > 0, F.col("prediction") / country)).select(
        "province_state", "country_region", DATE, "confirmed", "cases_next_7d", "prediction", "share")
