"""Tests that compare job output with the equivalent reference SQL query run in DuckDB."""

import duckdb
import pytest

from taktline.llm import jobs, statements
from taktline.llm.__main__ import main
from tests.support import assert_rows_equal, collect_rows

SQL_BY_JOB = {
    jobs.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.repeated_passage_removal: statements.REPEATED_PASSAGE_REMOVAL_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_cli_job_output_matches_reference_sql(spark, small_factory, tmp_path, job):
    main([job.__name__, small_factory, f"{tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    connection = duckdb.connect()
    connection.read_parquet(f"{small_factory}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(SQL_BY_JOB[job])
    assert result.columns == expected.columns
    assert_rows_equal(collect_rows(result), expected.fetchall())
