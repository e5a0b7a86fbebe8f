"""Every job with a SQL statement of its answer returns exactly that answer (as a multiset)."""

from __future__ import annotations

import os

import pytest

from courtline import jobs
from courtline.expected_sql import expected_sql
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    con = duck_for(path)
    assert df.columns == [d[0] for d in con.execute(expected_sql()[name]).description]
    got = spark_rows(df)
    want = duck_rows(con, expected_sql()[name])
    assert got == want, diff(got, want)
