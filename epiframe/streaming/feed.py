"""Maintaining the country-day panel from the streamed province feed.

The feed carries cumulative province counts as they arrive: re-sent
messages repeat a whole row, late reports arrive days after their date,
and revisions replace an earlier report for the same province and day.

One Structured Streaming query takes the messages in, and a table kept by report
month (``MonthlyTable``) holds the set of distinct messages of each
province-day. A re-sent copy is identical, so it adds nothing: no global
deduplication state and no watermark are needed, and late rows for any earlier
date are accepted. The report that counts (the latest arrival, ties by larger
feed id), the first one and all versions between follow from the set.

Rows are keyed by province-day, so a country holding a large share of the
provinces is spread over its provinces and days. Each micro-batch joins its
messages to those known of the same province-days, adds the result to the table,
and recomputes the country-days they belong to; both read the months of the
batch alone. A batch replayed after a failure joins the same messages to what
earlier batches left and writes the same parts again, so the tables are
exactly-once; the query's checkpoint records progress, so a restart neither
loses nor repeats input.

A file stream never reads a file name twice. If a file that was taken in is
replaced by another of the same name, the ledger therefore starts anew in a
folder of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import DATE, ENTITY
from epiframe.session import is_file, partition_values, path_exists, scratch_path, ship_package
from epiframe.sources.monthly import MonthlyTable, report_month
from epiframe.sources.tables import FEED_SCHEMA, stream_case_feed

LATE_SECONDS = 2 * 24 * 3600
LATENESS_SCHEMA = ("country_region string, month date, n_reports long, n_late long, "
                   "late_share double, median_delay_hours double, p90_delay_hours double, "
                   "max_delay_hours double, late_share_change double")
PROVINCE_KEYS = ["province_state", "country_region", "report_date"]
COUNTRY_KEYS = ["country_region", "report_date"]
MESSAGE_FIELDS = ["ingested_at", "feed_id", "confirmed", "deaths", "delay_s"]
_MESSAGE = "struct<ingested_at: timestamp, feed_id: long, confirmed: long, deaths: long, delay_s: long>"
PROVINCE_DAY_SCHEMA = (f"province_state string, country_region string, report_date date, messages array<{_MESSAGE}>, "
                       f"winner {_MESSAGE}, first_confirmed long, n_reports int, n_late int, max_delay_s long")
HISTORY_SCHEMA = ("province_state string, country_region string, report_date date, version int, "
                  "confirmed long, deaths long, valid_from timestamp, valid_to timestamp")


def province_day_state(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per province-day: its distinct messages in order of arrival, the one that counts, the first, and delays.

    ``known`` is an earlier result; its messages of the same province-days are included.

    Messages are dealt by ranges of days and sorted, so that those of a province-day follow
    each other and become its list in passing, and a task writes to few months.
    """
    ship_package()
    delay = F.unix_timestamp("ingested_at") - F.unix_timestamp(F.col("report_date").cast("timestamp"))
    messages = feed.select(*PROVINCE_KEYS, "ingested_at", "feed_id", "confirmed", "deaths", delay.alias("delay_s"))
    if known is not None:
        days = feed.select(*[F.col(k).alias(f"new_{k}") for k in PROVINCE_KEYS]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in PROVINCE_KEYS]
        messages = messages.unionByName(known.join(days, same, "left_semi").select(*PROVINCE_KEYS, F.inline("messages")))
    return (messages.repartitionByRange("report_date", "country_region")
            .sortWithinPartitions("report_date", "country_region", "province_state", *MESSAGE_FIELDS)
            .mapInArrow(_gather_days, PROVINCE_DAY_SCHEMA))


def _starts(rows: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Places of the rows that differ from the row before in any of the columns; nulls are equal."""
    differs = np.zeros(max(len(rows) - 1, 0), dtype=bool)
    for name in columns:
        column = rows.column(name)
        before, after = column[:-1], column[1:]
        differs |= pc.fill_null(pc.not_equal(before, after), False).to_numpy(zero_copy_only=False)
        if column.null_count:
            differs |= pc.not_equal(before.is_null(), after.is_null()).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(differs) + 1])


def _gather_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted messages into one row per province-day; a day that a batch may have cut waits for the next."""
    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        rows = rows.take(pa.array(_starts(rows, rows.schema.names)))
        last = _starts(rows, PROVINCE_KEYS)[-1]
        if last:
            yield _province_days(rows[:last])
        waiting = rows[last:]
    if waiting is not None:
        yield _province_days(waiting)


def _province_days(rows: pa.RecordBatch) -> pa.RecordBatch:
    starts = _starts(rows, PROVINCE_KEYS)
    ends = np.append(starts[1:], len(rows))
    messages = pa.StructArray.from_arrays([rows.column(c) for c in MESSAGE_FIELDS], MESSAGE_FIELDS)
    none = np.iinfo(np.int64).min
    delays = pc.fill_null(rows.column("delay_s"), none).to_numpy()
    longest = np.maximum.reduceat(delays, starts)
    first = rows.take(pa.array(starts))
    return pa.RecordBatch.from_pydict({
        **{k: first.column(k) for k in PROVINCE_KEYS},
        "messages": pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), messages),
        "winner": messages.take(pa.array(ends - 1)),
        "first_confirmed": first.column("confirmed"),
        "n_reports": pa.array(ends - starts, pa.int32()),
        "n_late": pa.array(np.add.reduceat((delays >= LATE_SECONDS).astype(np.int32), starts), pa.int32()),
        "max_delay_s": pa.array(longest, pa.int64(), mask=longest == none)})


def country_day_rows(provinces: DataFrame) -> DataFrame:
    """Sum province winners and message counts per country-day."""
    return provinces.groupBy(*COUNTRY_KEYS).agg(
        F.sum("winner.confirmed").cast("long").alias("confirmed"),
        F.sum("winner.deaths").cast("long").alias("deaths"),
        F.count(F.lit(1)).cast("long").alias("n_provinces"),
        F.sum("n_reports").cast("long").alias("n_reports"),
        F.sum("n_late").cast("long").alias("n_late"),
        (F.max("max_delay_s") / 3600.0).cast("double").alias("max_delay_hours"))


class FeedLedger:
    """One feed's streaming state and its province and country-day tables."""

    def __init__(self, spark: SparkSession, feed_path: str, root: str | None = None,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.feed_path = feed_path
        self.files_per_batch = files_per_batch
        self.root = root or scratch_path(spark, "feed_ledger", feed_path)
        self._open(max(map(int, partition_values(spark, self.root, "start")), default=0))

    def _open(self, start: int) -> None:
        self.start = start
        self.folder = os.path.join(self.root, f"start={start}")
        self.checkpoint = os.path.join(self.folder, "checkpoint")
        self.files = os.path.join(self.folder, "files")
        self.provinces = MonthlyTable(self.spark, os.path.join(self.folder, "provinces"), PROVINCE_KEYS, "report_date")
        self.countries = MonthlyTable(self.spark, os.path.join(self.folder, "country_days"), COUNTRY_KEYS, "report_date")

    def source(self) -> DataFrame:
        path = self.feed_path
        if is_file(self.spark, path):
            # The file source watches folders or globs; a one-file glob names a single file.
            path = path[:-1] + "[" + path[-1] + "]"
        return stream_case_feed(self.spark, path, self.files_per_batch)

    def _note_files(self) -> None:
        """Keep name, size and time of the files to take in; start anew if one taken in was replaced."""
        now = self.spark.read.format("binaryFile").load(self.feed_path).select("path", "length", "modificationTime")
        if path_exists(self.spark, self.files):
            taken = self.spark.read.schema(now.schema).parquet(self.files)
            if now.join(taken.select("path"), "path", "left_semi").exceptAll(taken).isEmpty():
                now = now.join(taken, "path", "left_anti")
            else:
                self._open(self.start + 1)
        now.write.mode("append").parquet(self.files)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # A stream's own session plans without adaptive execution, which would leave a file for each month in
        # every one of the shuffle partitions, however small.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        known = None
        if self.provinces.exists(before=batch_id):
            months = [m for m, in batch.select(report_month("report_date")).distinct().collect()]
            known = self.provinces.current(months, before=batch_id)
        months = self.provinces.add(province_day_state(batch, known), batch_id)
        if not months:
            return  # an empty micro-batch changes nothing
        # Sums are taken before the join: few rows then move, whatever the number of provinces.
        current = country_day_rows(self.provinces.current(months))
        if known is not None:  # otherwise these months hold nothing but this batch
            touched = self.provinces.changed(batch_id - 1).select(*COUNTRY_KEYS).distinct()
            current = current.join(touched, COUNTRY_KEYS, "left_semi")
        self.countries.add(current, batch_id)

    def run(self) -> None:
        """Process everything available now, then stop; resumes from the checkpoint."""
        self._note_files()
        feed = self.source().select("feed_id", *PROVINCE_KEYS, "confirmed", "deaths",
                                    "ingested_at")
        query = (feed.writeStream
                 .option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self._write)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def _country_days(self) -> DataFrame | None:
        return self.countries.current() if self.countries.exists() else None

    def panel(self) -> DataFrame:
        """One row per country and report date: the current sums over province winners."""
        df = self._country_days()
        if df is None:
            return self.spark.createDataFrame([], "entity string, date date, confirmed long, "
                                                  "deaths long, n_provinces long")
        return df.select(F.col("country_region").alias(ENTITY), F.col("report_date").alias(DATE),
                         "confirmed", "deaths", "n_provinces")

    def late_reports(self) -> DataFrame:
        """Per country-day: reports, reports two days late or more, largest delay in hours."""
        df = self._country_days()
        if df is None:
            return self.spark.createDataFrame([], "country_region string, report_date date, "
                                                  "n_reports long, n_late long, "
                                                  "max_delay_hours double")
        return df.select(*COUNTRY_KEYS, "n_reports", "n_late", "max_delay_hours")

    def revisions(self) -> DataFrame:
        """Province-days whose reported count changed after first receipt."""
        if not self.provinces.exists():
            return self.spark.createDataFrame(
                [], "province_state string, country_region string, report_date date, "
                    "first_confirmed long, final_confirmed long, n_versions long, "
                    "last_ingested_at timestamp")
        counts = F.array_distinct(F.filter("messages.confirmed", lambda c: c.isNotNull()))
        return (self.provinces.current().where(F.size(counts) >= 2)
                .select(*PROVINCE_KEYS, "first_confirmed",
                        F.col("winner.confirmed").alias("final_confirmed"),
                        F.size("messages").cast("long").alias("n_versions"),
                        F.col("winner.ingested_at").alias("last_ingested_at")))

    def history(self) -> DataFrame:
        """Every version of each province-day, with the time from which and until which it was current.

        Of several messages at one moment the one with the largest feed id
        counts. A message that repeats the counts before it opens no version.
        """
        if not self.provinces.exists():
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        after = lambda column, i: F.get(column, i + 1)["ingested_at"]
        same = lambda m, column, i: F.struct(m["confirmed"], m["deaths"]).eqNullSafe(
            F.struct(F.get(column, i - 1)["confirmed"], F.get(column, i - 1)["deaths"]))
        return (self.provinces.current()
                .withColumn("m", F.filter("messages", lambda m, i: ~m["ingested_at"].eqNullSafe(after("messages", i))))
                .withColumn("v", F.filter("m", lambda m, i: (i == 0) | ~same(m, "m", i)))
                .select(*PROVINCE_KEYS, "v", F.posexplode("v").alias("place", "version"))
                .select(*PROVINCE_KEYS, (F.col("place") + 1).alias("number"), "version.confirmed", "version.deaths",
                        F.col("version.ingested_at").alias("valid_from"), after("v", F.col("place")).alias("valid_to"))
                .withColumnRenamed("number", "version"))

    def as_of(self, moment: datetime) -> DataFrame:
        """Province counts as they stood at a moment."""
        at = F.lit(moment)
        return (self.history().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
                .select(*PROVINCE_KEYS, "confirmed", "deaths"))

    def lateness_profile(self) -> DataFrame:
        """Per country and report month: reports, late share, delay quantiles and their trend.

        Every distinct message counts once. Delays are floored to whole hours
        before the exact percentiles, so a group's percentile state holds at
        most a few hundred distinct values however many reports it has, and
        the aggregate combines map-side even for a country with a large
        share of the feed. ``late_share_change`` is the change from the
        country's previous reported month: a run of positive values flags
        reporting that is getting slower.
        """
        if not self.provinces.exists():
            return self.spark.createDataFrame([], LATENESS_SCHEMA)
        msgs = self.provinces.current().select("country_region", F.trunc("report_date", "month").alias("month"),
                              F.explode("messages").alias("m"))
        hours = F.floor(F.col("m.delay_s") / 3600)
        per_month = msgs.groupBy("country_region", "month").agg(
            F.count(F.lit(1)).cast("long").alias("n_reports"),
            F.count(F.when(F.col("m.delay_s") >= LATE_SECONDS, True)).cast("long").alias("n_late"),
            F.percentile(hours, 0.5).alias("median_delay_hours"),
            F.percentile(hours, 0.9).alias("p90_delay_hours"),
            (F.max("m.delay_s") / 3600.0).cast("double").alias("max_delay_hours"))
        share = (F.col("n_late") / F.col("n_reports")).cast("double")
        previous = F.lag("late_share").over(Window.partitionBy("country_region").orderBy("month"))
        return (per_month.withColumn("late_share", share)
                .withColumn("late_share_change", F.col("late_share") - previous)
                .select("country_region", "month", "n_reports", "n_late", "late_share",
                        "median_delay_hours", "p90_delay_hours", "max_delay_hours",
                        "late_share_change"))

    def last_batch(self) -> int | None:
        """The latest micro-batch that changed the panel; None before the first."""
        return max(self.countries.batches(), default=None)

    def changed_entities(self, after: int) -> DataFrame:
        """Countries with a country-day rewritten by a micro-batch later than ``after``."""
        rows = self.countries.changed(after)
        if rows is None:
            return self.spark.createDataFrame([], f"{ENTITY} string")
        return rows.select(F.col("country_region").alias(ENTITY)).distinct()


def batch_feed_panel(feed: DataFrame) -> DataFrame:
    """The same panel computed in one batch pass (for backfills and checks).

    Copies of a message collapse to one; per province-day the latest
    arrival wins (ties by larger feed id); sums per country-day.
    """
    winner = F.max_by(F.struct("confirmed", "deaths"), F.struct("ingested_at", "feed_id"))
    per_province = (feed.groupBy("province_state", "country_region", "report_date")
                    .agg(winner.alias("w")))
    return (per_province.groupBy(F.col("country_region").alias(ENTITY),
                                 F.col("report_date").alias(DATE))
            .agg(F.sum("w.confirmed").cast("long").alias("confirmed"),
                 F.sum("w.deaths").cast("long").alias("deaths"),
                 F.count(F.lit(1)).cast("long").alias("n_provinces")))


__all__ = ["FEED_SCHEMA", "FeedLedger", "batch_feed_panel", "country_day_rows",
           "province_day_state"]
