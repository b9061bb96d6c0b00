"""Every job that has a DuckDB statement returns exactly its rows, on the
regular tables and on the small tables with nulls and repeated keys."""

import os

import pytest

from tests.frames import diff, duck, rows_of_duck, rows_of_spark
from yieldlens.plans import duckdb_sql, jobs

NAMES = duckdb_sql.names()
FOLDERS = ["sf0.01", "odd"]
# Jobs that run one curation per landing day are checked on one folder.
ONE_FOLDER = {"compact_curated_table", "curate_incremental_by_day", "refresh_daily_summary"}


@pytest.fixture(scope="module")
def cons(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, cons, folder, name):
    if name in ONE_FOLDER and folder != FOLDERS[0]:
        pytest.skip("checked on the first folder")
    data_dir = os.path.join(data_root, folder)
    con = cons[folder]
    sql = duckdb_sql.statement(name)
    df = getattr(jobs, name)(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert df.columns == [d[0] for d in con.execute(sql).description]
    assert got == want, diff(got, want)
