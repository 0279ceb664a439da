"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
import support

from paystream.plans import jobs, oracle
from paystream.streaming import jobs as stream_jobs

STATEMENTS = oracle.statements()
BATCH = sorted(n for n in STATEMENTS if hasattr(jobs, n))
STREAMING = sorted(n for n in STATEMENTS if hasattr(stream_jobs, n))


def check(spark, fn, name, folder):
    df = fn(spark, folder)
    columns = support.compared_columns(df)
    got = support.spark_rows(df, columns)
    want = support.duck_rows(support.duck(folder), STATEMENTS[name], columns)
    problems = support.diff_rows(got, want)
    assert not problems, f"{name} differs from its reference SQL:\n" + "\n".join(problems)


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_reference_sql(spark, small_tables, name):
    check(spark, getattr(jobs, name), name, small_tables)


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_reference_sql_on_damaged_tables(spark, odd_tables, name):
    check(spark, getattr(jobs, name), name, odd_tables)


@pytest.mark.parametrize("name", STREAMING)
def test_streaming_job_matches_reference_sql(spark, small_tables, name):
    check(spark, getattr(stream_jobs, name), name, small_tables)
