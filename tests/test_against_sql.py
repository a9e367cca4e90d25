"""Every job with expected-result SQL returns the same rows as that SQL (DuckDB over the same tables)."""

import os

import pytest

from demandcast.cli import JOBS
from demandcast.plans import sql
from tests.compare import assert_same_rows, duck

NAMES = [n for n in sql.names() if n in JOBS]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, connections, folder, name):
    data_dir = os.path.join(data_root, folder)
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = connections[folder].execute(sql.load(name)).df()
    assert_same_rows(actual, expected)


def test_every_sql_file_has_a_job():
    assert set(sql.names()) <= set(JOBS)
