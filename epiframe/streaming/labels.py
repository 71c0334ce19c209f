"""Keeping risk labels current as feed days arrive and covariates change.

Labels are brought up to date after the feed ledger, from the tables it
maintains, so the ledger itself never needs covariates. Each update
recomputes the entities whose days changed since the last one (their whole
series, since windows and trimming look across days). Of the covariates, risk
labels use the population only: entities whose own population changed are
recomputed too, and when the median moves, so are those without one.
Populations are taken from the covariates once for each edition of their
files, and days are counted anew only for entities whose days changed.

An update adds the entities it recomputes (with their own population and number
of days), their labels, and last a one-row summary, each in a partition named by the update's
number. Only updates with a summary count, so one that failed halfway is done
again under a new number. Readers see, for each entity, the labels of the
latest update that recomputed it, so rows that a recomputation no longer
produces (for example newly trimmed days) disappear.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.columns import ENTITY
from epiframe.operators.indicators import add_features
from epiframe.operators.panel import enrich_counts, join_static, static_covariates
from epiframe.operators.risk import add_risk_labels
from epiframe.session import partition_values, path_exists, path_fingerprint, scratch_path, stored_once
from epiframe.sources.monthly import latest_version
from epiframe.sources.tables import read_covariates
from epiframe.streaming.feed import FeedLedger

LABEL_COLUMNS = [ENTITY, "date", "risk_points", "risk_label", "risk_label_text"]
LABEL_SCHEMA = f"{ENTITY} string, date date, risk_points int, risk_label int, risk_label_text string"
RECOMPUTED_SCHEMA = f"{ENTITY} string, population double, days long"
SUMMARY_SCHEMA = "feed_batch long, median double, covariates string"


def label_feed_panel(counts: DataFrame, covariates: DataFrame,
                     medians: DataFrame | None = None) -> DataFrame:
    """Risk labels of a feed-built panel (counts joined with covariates, features, trim)."""
    panel = enrich_counts(counts.select(ENTITY, "date", "confirmed", "deaths"), covariates, medians)
    return add_risk_labels(add_features(panel)).select(*LABEL_COLUMNS)


class LabelMaintainer:
    """Recomputes the labels of entities whose inputs changed."""

    def __init__(self, spark: SparkSession, covariates_path: str, root: str):
        self.spark = spark
        self.covariates_path = covariates_path
        self.labels_path = os.path.join(root, "labels")
        self.recomputed_path = os.path.join(root, "recomputed")
        self.summary_path = os.path.join(root, "updates")

    def _read(self, path: str, schema: str) -> DataFrame:
        """One of the tables, under its declared schema: it may have no rows yet."""
        schema = f"{schema}, update long"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _add(self, rows: DataFrame, path: str, number: int) -> None:
        rows.withColumn("update", F.lit(number)).write.mode("append").partitionBy("update").parquet(path)

    def _latest(self) -> DataFrame:
        """Each entity's latest finished recomputation: its population and days then, and the update's number."""
        finished = self._read(self.summary_path, SUMMARY_SCHEMA).select("update")
        rows = self._read(self.recomputed_path, RECOMPUTED_SCHEMA).join(finished, "update", "left_semi")
        return latest_version(rows.withColumnRenamed("update", "batch_id"), [ENTITY]).withColumnRenamed(
            "batch_id", "update")

    def _populations(self, edition: str) -> DataFrame:
        """location, date and population: each location's latest known one, stored once per edition of the covariates."""
        def write(path: str) -> None:
            covariates = read_covariates(self.spark, self.covariates_path)
            if "population" not in covariates.columns:
                covariates = covariates.withColumn("population", F.lit(None).cast("double"))
            (static_covariates(covariates.select("location", "date", "population"))
             .select("location", F.lit("1970-01-01").cast("date").alias("date"), "population").write.parquet(path))
        return self.spark.read.parquet(
            stored_once(self.spark, "feed_populations", self.covariates_path, edition, write=write))

    def update(self, ledger: FeedLedger) -> None:
        """Bring the labels up to date with the ledger's panel and the covariates."""
        feed_batch = ledger.last_batch()
        if feed_batch is None:
            return
        spark = self.spark
        last = self._read(self.summary_path, SUMMARY_SCHEMA).orderBy(F.col("update").desc()).first()
        edition = path_fingerprint(spark, self.covariates_path)
        if last and (last.feed_batch, last.covariates) == (feed_batch, edition):
            return
        number = 1 + max((int(n) for path in (self.recomputed_path, self.summary_path)
                          for n in partition_values(spark, path, "update")), default=-1)
        population, counts = self._populations(edition), ledger.panel()
        changed = (counts.join(ledger.changed_entities(last.feed_batch if last else -1), ENTITY, "left_semi")
                   .groupBy(ENTITY).agg(F.count("*").alias("days_now")))
        known = self._latest().select(ENTITY, F.col("population").alias("before"), "days", F.lit(True).alias("known"))
        days = known.join(changed, ENTITY, "full").withColumn("days", F.coalesce("days_now", "days"))
        own = join_static(days, static_covariates(population))
        median = own.agg(F.percentile("population", 0.5, F.col("days"))).first()[0]
        median_moved = F.lit(last is None or median != last.median)
        stale = (own.where(F.col("known").isNull() | F.col("days_now").isNotNull()
                           | (F.col("population").isNull() & median_moved)
                           | ~F.col("population").eqNullSafe(F.col("before")))
                 .select(ENTITY, "population", "days"))
        self._add(stale, self.recomputed_path, number)
        scope = self._read(self.recomputed_path, RECOMPUTED_SCHEMA).where(F.col("update") == number)
        if not scope.isEmpty():
            medians = spark.createDataFrame([(median,)], "__median_population double")
            self._add(label_feed_panel(counts.join(scope, ENTITY, "left_semi"), population, medians),
                      self.labels_path, number)
        self._add(spark.createDataFrame([(feed_batch, median, edition)], SUMMARY_SCHEMA), self.summary_path, number)

    def labels(self) -> DataFrame:
        """Current labels: per entity, the rows of the latest update that recomputed it."""
        return (self._read(self.labels_path, LABEL_SCHEMA)
                .join(self._latest(), [ENTITY, "update"], "left_semi").select(*LABEL_COLUMNS))


def maintain_feed(spark: SparkSession, feed_path: str, root: str | None = None) -> FeedLedger:
    """Run the feed ledger over the input available now.

    State lives under the checkpoint root, keyed by the feed's path, so a
    second call resumes where the first stopped.
    """
    ledger = FeedLedger(spark, feed_path, root)
    ledger.run()
    return ledger


def maintain_labels(spark: SparkSession, feed_path: str, covariates_path: str,
                    root: str | None = None) -> LabelMaintainer:
    """Run the feed ledger, then bring the risk labels up to date with it and the covariates."""
    ledger = maintain_feed(spark, feed_path, root)
    # Labels belong to one start of the ledger, whose batches they count.
    folder = root or scratch_path(spark, "feed_labels", feed_path, covariates_path)
    maintainer = LabelMaintainer(spark, covariates_path, os.path.join(folder, f"labels-{ledger.start}"))
    maintainer.update(ledger)
    return maintainer
