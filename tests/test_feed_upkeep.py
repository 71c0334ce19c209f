"""The feed's tables over many batches, replaced files and past states (all messages made up for the tests)."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from epiframe.operators import panel
from epiframe.sources.tables import FEED_SCHEMA
from epiframe.streaming.feed import FeedLedger, batch_feed_panel, province_day_state
from epiframe.streaming.labels import maintain_labels

DAY = dt.date(2021, 1, 1)


def message(i, province, day, confirmed, deaths, hour):
    return (i, province, "X", DAY + dt.timedelta(days=day), confirmed, deaths, "daily", dt.datetime(2021, 1, 2) + dt.timedelta(hours=hour))


def put(table_of, rows, path):
    table_of(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(str(path))


def panel_rows(ledger):
    return sorted(map(tuple, ledger.panel().collect()))


def test_many_small_batches_equal_one_and_files_stay_level(spark, table_of, tmp_path):
    rows = [message(i, f"P{i % 3}", i % 5, 100 + i, i % 4 or None, i // 2) for i in range(40)]
    ledger = FeedLedger(spark, str(tmp_path / "feed/*"), str(tmp_path / "state"), files_per_batch=1)
    ledger.provinces.merge_after = ledger.countries.merge_after = 3
    sources = []
    for i in range(10):
        put(table_of, rows[i * 4:i * 4 + 4], tmp_path / f"feed/part{i}")
        ledger.run()
        sources.append(sum(map(len, ledger.provinces.sources())))
    assert max(sources) <= 3 and ledger.countries.batches()[-1] >= 9
    want = batch_feed_panel(table_of(rows, FEED_SCHEMA)).select("entity", "date", "confirmed", "deaths", "n_provinces")
    assert panel_rows(ledger) == sorted(map(tuple, want.collect()))
    again = FeedLedger(spark, str(tmp_path / "feed/*"), str(tmp_path / "other"))
    again.run()
    assert panel_rows(again) == panel_rows(ledger)
    assert sorted(map(str, again.history().collect())) == sorted(map(str, ledger.history().collect()))


def test_a_read_that_began_before_a_merge_goes_on(spark, table_of, tmp_path):
    ledger = FeedLedger(spark, str(tmp_path / "feed/*"), str(tmp_path / "state"))
    ledger.provinces.merge_after = 2
    put(table_of, [message(1, "P", 0, 1, 0, 0)], tmp_path / "feed/a")
    ledger.run()
    reading = ledger.provinces.current()
    put(table_of, [message(2, "P", 0, 2, 0, 1)], tmp_path / "feed/b")
    ledger.run()
    assert len(ledger.provinces.sources()[0]) == 1
    assert [r.winner.confirmed for r in reading.collect()] == [1]
    assert [r.winner.confirmed for r in ledger.provinces.current().collect()] == [2]


def test_a_replaced_file_is_taken_in_anew(spark, table_of, tmp_path):
    path = tmp_path / "feed.parquet"
    def write(confirmed):
        days = [message(i, "P", i, confirmed * (i + 1), 0, 24 * i) for i in range(40)]
        put(table_of, days, tmp_path / f"rows{confirmed}")
        shutil.copyfile(next((tmp_path / f"rows{confirmed}").glob("*.parquet")), path)
    covariates = tmp_path / "covariates"
    table_of([("X", DAY, 1e6)], "location string, date date, population double").write.parquet(str(covariates))
    labels = lambda: {r.date: r.risk_label for r in maintain_labels(
        spark, str(path), str(covariates), str(tmp_path / "state")).labels().collect()}
    write(10)
    before = labels()
    ledger = FeedLedger(spark, str(path), str(tmp_path / "state"))
    assert ledger.panel().agg(F.max("confirmed")).first()[0] == 400
    ledger.run()
    assert ledger.start == 0  # the same file changes nothing
    write(100_000)
    after = labels()
    ledger = FeedLedger(spark, str(path), str(tmp_path / "state"))
    assert ledger.start == 1 and ledger.panel().agg(F.max("confirmed")).first()[0] == 4_000_000
    assert before.keys() == after.keys() and set(after.values()) != set(before.values())


def test_messages_lie_in_few_files_and_a_repeated_batch_changes_nothing(spark, table_of, tmp_path):
    first = [message(i, f"P{i % 50}", i % 28, 100 + i, 1, i) for i in range(400)]
    second = [message(1000 + i, f"P{i % 50}", i % 28, 500 + i, 2, 900 + i) for i in range(100)]
    ledger = FeedLedger(spark, str(tmp_path / "feed/*"), str(tmp_path / "state"))
    put(table_of, first, tmp_path / "feed/a")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        ledger.run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    # Many shuffle partitions leave neither a store of state nor a file each.
    assert not (tmp_path / "state/start=0/checkpoint/state").exists()
    assert len(list((tmp_path / "state/start=0/provinces").rglob("*.parquet"))) <= 8
    put(table_of, second, tmp_path / "feed/b")
    ledger.run()
    rows = lambda: (panel_rows(ledger), sorted(map(str, ledger.history().collect())))
    before = rows()
    ledger._write(table_of(second, FEED_SCHEMA), ledger.last_batch())
    assert rows() == before
    want = batch_feed_panel(table_of(first + second, FEED_SCHEMA)).select("entity", "date", "confirmed", "deaths", "n_provinces")
    assert before[0] == sorted(map(tuple, want.collect()))


def test_a_task_holds_few_months(spark, table_of):
    feed = table_of([message(i, f"P{i % 3}", i, i, 0, 24 * i) for i in range(360)], FEED_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        held = province_day_state(feed).select(F.spark_partition_id(), F.trunc("report_date", "month")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert held <= 12 + 4  # months and shuffle partitions


def test_messages_gather_across_batches(spark, table_of):
    rows = [message(i // 2, [None, "P", "Q"][i % 3], i % 4, i % 5 or None, None, i % 7 * 12) for i in range(120)]
    rows += rows[::3] + [(200, "P", None, DAY, 1, 1, "daily", None)]
    want = {}
    for i, province, country, day, confirmed, deaths, _, at in rows:
        late = None if at is None else int((at - dt.datetime.combine(day, dt.time())).total_seconds())
        want.setdefault((province, country, day), set()).add((at, i, confirmed, deaths, late))
    nulls_first = lambda m: [(v is not None, v) for v in m]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = province_day_state(table_of(rows, FEED_SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(want)
    for r in found:
        messages = sorted(want[r.province_state, r.country_region, r.report_date], key=nulls_first)
        delays = [m[4] for m in messages if m[4] is not None]
        assert list(map(tuple, r.messages)) == messages and tuple(r.winner) == messages[-1]
        assert (r.first_confirmed, r.n_reports, r.n_late, r.max_delay_s) == (
            messages[0][2], len(messages), sum(d >= 172_800 for d in delays), max(delays, default=None))


def test_history_by_hand(spark, table_of, tmp_path):
    rows = [message(1, None, 0, 10, None, 0), message(1, None, 0, 10, None, 0),  # sent twice
            message(2, None, 0, 10, None, 5),  # repeats the counts
            message(4, None, 0, 12, 1, 9), message(3, None, 0, 11, 1, 9),  # at one moment: the larger id counts
            message(5, None, 0, 10, None, 20), message(6, "P", 0, 7, 0, 3)]
    put(table_of, rows, tmp_path / "feed/a")
    ledger = FeedLedger(spark, str(tmp_path / "feed/*"), str(tmp_path / "state"))
    assert ledger.history().collect() == []
    ledger.run()
    at = lambda hour: dt.datetime(2021, 1, 2) + dt.timedelta(hours=hour)
    assert {tuple(r)[3:] for r in ledger.history().where("province_state is null").collect()} == {
        (1, 10, None, at(0), at(9)), (2, 12, 1, at(9), at(20)), (3, 10, None, at(20), None)}
    stood = lambda hour: {(r.province_state, r.confirmed) for r in ledger.as_of(at(hour)).collect()}
    assert (stood(-1), stood(4), stood(9), stood(99)) == (set(), {(None, 10), ("P", 7)}, {(None, 12), ("P", 7)}, {(None, 10), ("P", 7)})


def test_differences_of_feed_and_wide_counts(table_of):
    schema = "entity string, date date, confirmed long, deaths long"
    later = DAY + dt.timedelta(days=1)
    feed = table_of([("A", DAY, 1, None), ("B", DAY, 1, None), ("C", DAY, 1, 2), ("D", DAY, None, None)], schema)
    wide = table_of([("A", DAY, 1, None), ("B", DAY, 1, 0), ("C", later, 1, 2)], schema)
    assert {tuple(r) for r in panel.count_differences(feed, wide).collect()} == {
        ("B", DAY, 1, 1, None, 0), ("C", DAY, 1, None, 2, None), ("C", later, None, 1, None, 2),
        ("D", DAY, None, None, None, None)}
