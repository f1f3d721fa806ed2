"""Every query with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from ordersight.plans import jobs
from ordersight.plans.sql import available, load
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf_dir, name):
    cols, rows = duckdb_rows(sf_dir, load(name))
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), cols, rows)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    cols, rows = duckdb_rows(folder, load(name))
    assert_same_rows(getattr(jobs, name)(spark, folder), cols, rows)
