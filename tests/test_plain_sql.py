"""Compare jobs that have reference SQL with the result of running that SQL in DuckDB."""

import duckdb
import pytest

from quayside import queries
from quayside.sources.tables import SCHEMAS
from tests.helpers import assert_rows

JOBS = queries.discover_jobs()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if queries.get_reference_sql(name)]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(name))
        result_df = JOBS[name](spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
