"""Plan checks and partitioning invariance.

Jobs outside the per-series fits must stay in the JVM (no Python stage) and
every window must be partitioned, so no window pulls a whole table into one
task. Results must not depend on how the input happens to be partitioned
or ordered.
"""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.indicators import add_features
from epiframe.operators.panel import assemble_panel
from epiframe.operators.risk import add_risk_labels
from epiframe.plans import jobs, panels
from epiframe.plans.reference_sql import REFERENCE_SQL
from epiframe.sources.tables import read_case_feed, table_path
from epiframe.streaming.feed import batch_feed_panel


def _plan_nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _python_stages(nodes):
    return [n["class"] for n in nodes if "Python" in n["class"] or "Pandas" in n["class"]]


def _unpartitioned_windows(nodes):
    return [n["class"] for n in nodes
            if n["class"].endswith(("WindowExec", "WindowGroupLimitExec"))
            and not n.get("partitionSpec")]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_plan_stays_in_the_jvm_with_partitioned_windows(spark, small, name):
    nodes = _plan_nodes(getattr(jobs, name)(spark, small))
    assert _python_stages(nodes) == []
    assert _unpartitioned_windows(nodes) == []


def test_enriched_panel_plan(spark, small):
    nodes = _plan_nodes(panels.build_enriched(spark, small))
    windows = [n for n in nodes if n["class"].endswith("WindowExec")]
    assert windows and _unpartitioned_windows(nodes) == []
    assert _python_stages(nodes) == []


def test_per_series_jobs_are_the_only_python_stages(spark, small):
    nodes = _plan_nodes(jobs.wave_peaks(spark, small))
    assert _python_stages(nodes)
    assert _unpartitioned_windows(nodes) == []


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_panel_does_not_depend_on_input_partitioning(spark, data_root):
    data = os.path.join(data_root, "odd")
    conf, deaths, cov = panels.load_inputs(spark, data)

    def labelled(c, d, v):
        return add_risk_labels(add_features(assemble_panel(c, d, v), trim=False))

    def scramble(df, seed):
        return df.repartition(5).orderBy(F.rand(seed)).repartition(3)

    plain = labelled(conf, deaths, cov)
    shuffled = labelled(scramble(conf, 1), scramble(deaths, 2), scramble(cov, 3))
    assert _rows(plain) == _rows(shuffled)


def _feed_panel(spark, data_dir):
    return batch_feed_panel(read_case_feed(spark, table_path(data_dir, "case_feed")))


@pytest.mark.parametrize("build", [jobs.sum_subregions, jobs.join_cases_deaths,
                                   jobs.count_corrections, _feed_panel],
                         ids=["sum_subregions", "join_cases_deaths", "count_corrections",
                              "feed_panel"])
def test_aggregates_combine_before_the_shuffle(spark, small, build):
    # A country may hold a large share of all provinces: its rows must be
    # summed inside each input task before any exchange moves them.
    plan = build(spark, small)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    partials = [i for i, line in enumerate(lines) if "partial_" in line
                or ("HashAggregate" in line and "functions=[]" in line)]
    assert exchanges and partials
    assert all(any(p > e for p in partials) for e in exchanges)
