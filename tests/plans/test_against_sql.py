"""Check that each job with a reference SQL query returns the same rows as that query."""

from importlib.resources import files

import pytest

from riskloom.cli import discover_jobs
from riskloom.plans import sql
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in discover_jobs().items()
    if files(sql).joinpath(f"{name}.sql").is_file()
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough_dir, name):
    assert_same_rows(
        JOBS_WITH_SQL[name](spark, rough_dir).toArrow(),
        run_sql(sql.load_query(name), rough_dir),
    )
