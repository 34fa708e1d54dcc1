"""Survival odds: the estimates solve the likelihood equations, computed here with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tablemill.operators.logistic import fit_logistic
from tablemill.plans import passengers
from tablemill.sources.tables import PASSENGERS_SCHEMA, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_solve_the_likelihood_equations(spark, scratch_dir, folder):
    table = read_table(spark, data_dir(folder), "passengers")
    result = passengers.run_survival_odds(spark, table, scratch_dir)
    odds = {row.term: row for row in result.odds.collect()}
    assert list(odds) == ["intercept", *passengers.ODDS_TERMS]
    assert result.n_used + result.n_left_out == table.select("passenger_id").distinct().count()
    used = result.observations.toPandas()
    x = np.column_stack([np.ones(len(used)), used[passengers.ODDS_TERMS].to_numpy(float)])
    chance = 1 / (1 + np.exp(-x @ np.array([row.coefficient for row in odds.values()])))
    assert chance.sum() == pytest.approx(used.survived.sum())
    assert np.abs(x.T @ (used.survived - chance)).max() < 1e-5 * len(used)
    errors = np.sqrt(np.diag(np.linalg.inv((x * (chance * (1 - chance))[:, None]).T @ x)))
    assert [row.std_error for row in odds.values()] == pytest.approx(errors.tolist(), rel=1e-6)
    for row in odds.values():
        assert row.odds_low < row.odds_ratio < row.odds_high


def test_repeated_rows_change_nothing(spark, scratch_dir):
    table = read_table(spark, data_dir("sf0.01"), "passengers")
    once, twice = (passengers.run_survival_odds(spark, rows, f"{scratch_dir}/{name}").odds.collect()
                   for name, rows in (("once", table), ("twice", table.union(table))))
    for a, b in zip(once, twice):
        assert a[1:] == pytest.approx(b[1:])


@pytest.mark.parametrize("rows", [
    [], [(1, 1.0, 2.0)], [(k % 2, float(k), 2.0 * k) for k in range(20)],     # nothing, one row, inputs that agree
    [(int(k > 9), float(k), float(k % 3)) for k in range(20)],                # the first input separates
    [(1, float(k), float(k % 3)) for k in range(20)]])                       # all outcomes agree
def test_no_unique_finite_estimate(spark, rows):
    assert fit_logistic(spark.createDataFrame(rows, "y int, a double, b double"), "y", ["a", "b"]) is None


def test_empty_manifest(spark, scratch_dir):
    result = passengers.run_survival_odds(spark, spark.createDataFrame([], PASSENGERS_SCHEMA), scratch_dir)
    assert [row[1:] for row in result.odds.collect()] == [(None,) * 5] * 7
