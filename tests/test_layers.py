"""Every job that has a DuckDB statement of its result, checked against it on
the regular data and on the odd data (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from starloom.jobs import JOBS
from starloom.plans.reference_sql import available, statement
from tests.oracle import assert_same_rows, duck

STATED = [name for name in available() if name in JOBS]


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_job_matches_statement(spark, request, name, data):
    source = request.getfixturevalue(data)
    assert_same_rows(JOBS[name](spark, source), duck(source), statement(name))
