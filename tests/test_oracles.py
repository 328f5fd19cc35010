"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from quotemart import jobs
from quotemart.oracle import ORACLE_SQL
from tests.compare import assert_same_rows, duck

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    want = duck(sample_dir).execute(ORACLE_SQL[name]).fetchall()
    assert_same_rows(df.collect(), want, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    want = duck(odd_dir).execute(ORACLE_SQL[name]).fetchall()
    assert_same_rows(df.collect(), want, name)
