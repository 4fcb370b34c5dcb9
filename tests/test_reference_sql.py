"""Every job that has reference SQL returns exactly what the SQL returns,
on the medium tables and on the small copy with nulls and repeated keys."""

import os

import pytest

from citypulse.plans import sql
from tests.oracle import assert_same, duckdb_over
from tests.registry import JSON_COLUMNS, UNORDERED_COLUMNS, jobs_with_sql

JOBS = jobs_with_sql()
FOLDERS = ["sf0.01", "odd"]


def _folder(data_root, name):
    direct = os.path.join(data_root, name)
    return direct if os.path.isdir(direct) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(_folder(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, connections, folder, name):
    tables = _folder(data_root, folder)
    df = JOBS[name](spark, tables)
    assert_same(
        df,
        connections[folder],
        sql.load(name),
        json_columns=JSON_COLUMNS.get(name, ()),
        unordered_columns=UNORDERED_COLUMNS.get(name, ()),
    )
