"""Every job with reference SQL returns the same rows as the SQL, on two inputs.

sf0.01 is the regular small table set; ``odd`` is a copy with nulls,
repeated rows and repeated keys.
"""

import os

import pytest
from compare import compare, duck

from epiframe.plans import jobs
from epiframe.plans.reference_sql import REFERENCE_SQL

ORDERED = {"latest_risk_snapshot"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, tables, name):
    path, con = tables
    compare(getattr(jobs, name)(spark, path), con, REFERENCE_SQL[name], ordered=name in ORDERED)
