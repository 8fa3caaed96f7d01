"""Every query with check SQL matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck_connection
from ledgerline import jobs
from ledgerline.plans.oracle import ORACLE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck_connection(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_check_sql(spark, data_dir, connections, folder, name):
    path = os.path.join(data_dir, folder)
    ok, message = compare(getattr(jobs, name)(spark, path), connections[folder], ORACLE_SQL[name])
    assert ok, message
