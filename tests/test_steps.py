"""The building-block steps against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from precinct import steps
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(steps.STEP_ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_step_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(steps, name)(spark, data_dir), data_dir, steps.STEP_ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["keyed_incidents", "star_join", "csv_pattern_load"])
def test_step_runs(spark, small_dir, name):
    df = getattr(steps, name)(spark, small_dir)
    assert df.count() > 0
