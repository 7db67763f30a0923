"""Each job equals its DuckDB statement on the small and the dirty tables."""

import os

import pytest

from devpulse import jobs
from devpulse.operators import duckdb_sql
from tests.helpers import assert_same_rows, duck

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", duckdb_sql.CHECKED)
def test_job_matches_sql(spark, data_root, connections, dataset, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, dataset))
    assert_same_rows(df, connections[dataset], duckdb_sql.model(name))
