import pytest

from storeloss.plans import sql
from storeloss.plans.catalog import get_all_jobs
from tests.support import assert_frames_equal, sql_reference

SQL_JOBS = sorted(sql.load_definitions().keys() & get_all_jobs())


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_reference(run_job, data_dir, name):
    expected = sql_reference(data_dir, name)
    assert len(expected) > 0
    assert_frames_equal(run_job(name, data_dir).to_pandas(), expected)
