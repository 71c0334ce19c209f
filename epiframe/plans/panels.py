"""End-to-end panel jobs: from the three input tables to the labelled panel.

Each ``*_frame`` function returns a lazy DataFrame over the tables in a
data folder. The ``write_*`` functions materialise a result as a Parquet
table clustered by entity and sorted by date, which both cuts the lineage
for later jobs and lets readers skip row groups by entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY
from epiframe.operators.indicators import FEATURE_COLUMNS, add_features, trim_incomplete
from epiframe.operators.panel import PANEL_COLUMNS, assemble_panel
from epiframe.operators.risk import add_risk_labels
from epiframe.session import path_fingerprint, run_path, stored_once
from epiframe.sources.tables import read_covariates, read_wide_counts, table_path


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The two wide count tables and the covariates, each with a declared schema."""
    return (read_wide_counts(spark, table_path(data_dir, "confirmed_wide")),
            read_wide_counts(spark, table_path(data_dir, "deaths_wide")),
            read_covariates(spark, table_path(data_dir, "covariates")))


def build_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untrimmed panel with every feature and risk label, as one lazy plan."""
    return add_risk_labels(add_features(assemble_panel(*load_inputs(spark, data_dir)), trim=False))


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``build_enriched`` materialised once per input under the checkpoint folder.

    Most jobs start from some projection of this table, so it is computed
    from the wide inputs once and then read back: the many jobs that
    follow scan a compact long table instead of re-deriving it. Changed
    input gets a new table, and an interrupted write is never read.
    """
    return spark.read.parquet(stored_once(
        spark, "enriched_panel", input_fingerprint(spark, data_dir),
        write=lambda path: write_entity_table(build_enriched(spark, data_dir), path)))


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the panel's input tables does."""
    return path_fingerprint(spark, *(table_path(data_dir, t)
                                     for t in ("confirmed_wide", "deaths_wide", "covariates")))


def panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched country-day panel over the tables in ``data_dir``."""
    return enriched_table(spark, data_dir).select(*PANEL_COLUMNS)


def feature_frame(spark: SparkSession, data_dir: str, trim: bool = True) -> DataFrame:
    """The feature panel; ``trim=False`` keeps the rows without a full lag or target."""
    df = enriched_table(spark, data_dir)
    if trim:
        df = trim_incomplete(df)
    return df.select(*PANEL_COLUMNS, *FEATURE_COLUMNS)


def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed feature panel with risk points and labels."""
    return trim_incomplete(enriched_table(spark, data_dir)).select(
        *PANEL_COLUMNS, *FEATURE_COLUMNS, *LABEL_COLUMNS)


def write_entity_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write a table keyed by (entity, date) to a new path and read it back.

    Rows are hash-clustered by entity into files and sorted by entity and
    date inside each file, so a reader filtering on entities prunes row
    groups and a reader windowing by entity finds each entity in one file.
    An existing path is never overwritten: the write fails instead.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, ENTITY).sortWithinPartitions(ENTITY, DATE)
     .write.parquet(path))
    return spark.read.parquet(path)


LABEL_COLUMNS = ["risk_points", "risk_label", "risk_label_text"]


def _copy(df: DataFrame, path: str) -> DataFrame:
    """Write columns of the enriched table, which is clustered and sorted already, without a further shuffle."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return _copy(panel_frame(spark, data_dir), out_path or run_path(spark, "panel", data_dir))


def panel_from_csv(spark: SparkSession, confirmed: str, deaths: str, covariates: str) -> DataFrame:
    """The enriched panel of public CSV files (or folders of them), written as a table."""
    panel = assemble_panel(read_wide_counts(spark, confirmed, "csv"), read_wide_counts(spark, deaths, "csv"),
                           read_covariates(spark, covariates, "csv"))
    return write_entity_table(panel, run_path(spark, "panel", confirmed, deaths, covariates))


def import_csv(spark: SparkSession, confirmed: str, deaths: str, covariates: str, data_dir: str) -> None:
    """Turn public CSV files into a data folder on which every job runs; existing tables are not replaced."""
    for name, path in (("confirmed_wide", confirmed), ("deaths_wide", deaths)):
        read_wide_counts(spark, path, "csv").write.parquet(table_path(data_dir, name))
    read_covariates(spark, covariates, "csv").write.parquet(table_path(data_dir, "covariates"))


def write_feature_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return _copy(feature_frame(spark, data_dir), out_path or run_path(spark, "feature_panel", data_dir))


def write_labelled_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return _copy(labelled_frame(spark, data_dir), out_path or run_path(spark, "labelled_panel", data_dir))


def latest_rows(df: DataFrame) -> DataFrame:
    """The whole row with the greatest date per entity, nulls included."""
    w = Window.partitionBy(ENTITY).orderBy(F.col(DATE).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


SNAPSHOT_COLUMNS = [ENTITY, DATE, "confirmed", "cases_7d_avg", "growth_rate_7d", "rt_proxy",
                    "population", "risk_points", "risk_label", "risk_label_text"]


def latest_risk_snapshot(labelled: DataFrame) -> DataFrame:
    """Each entity's latest labelled row, highest risk first, then by entity."""
    return (latest_rows(labelled).select(*SNAPSHOT_COLUMNS)
            .orderBy(F.col("risk_points").desc(), F.col(ENTITY).asc()))
