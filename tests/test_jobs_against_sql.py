"""Test that each job with a companion SQL file returns the same result as running that SQL in DuckDB."""

from pathlib import Path

import pytest

from curarium import plans
from tests.support import assert_same_table, run_sql

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*/*.sql"))


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, job_runs):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_runs.start(*[item.callspec.id for item in selected_tests])


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(sql_file, job_runs, awkward_dir):
    expected = run_sql(awkward_dir, sql_file.read_text())
    assert expected.num_rows > 0
    assert_same_table(job_runs[sql_file.stem].result, expected)
