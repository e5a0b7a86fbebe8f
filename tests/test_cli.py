"""The command-line entry runs a job with parameters and writes its whole result."""

from __future__ import annotations

import os
import tempfile

from courtline import jobs
from courtline.__main__ import job_names, main, parse_value
from tests.compare import spark_rows
from tests.conftest import data_root


def test_job_names_are_dataframe_jobs():
    names = job_names()
    assert "standings" in names and "daily_refresh" in names and "league_codes" not in names


def test_parse_value():
    assert (parse_value("20"), parse_value("2.5"), parse_value("MBB")) == (20, 2.5, "MBB")


def test_writes_result(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "standings")
    main(["standings", folder, "gender=MBB", "league=MCC", "--out", out])
    want = jobs.standings(spark, folder, gender="MBB", league="MCC")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(want)
