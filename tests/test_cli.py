"""The command-line runner writes a job's result as Parquet and refuses to overwrite."""

from __future__ import annotations

import os

import pytest

from tablemill import cli
from tests.conftest import data_dir


def test_cli_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    assert cli.main(["monthly_mean_close", data_dir("sf0.001"), out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"Year", "Month", "Mean"}
    with pytest.raises(Exception):
        cli.main(["monthly_mean_close", data_dir("sf0.001"), out])
