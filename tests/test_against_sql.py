"""Compare each job that has an equivalent SQL query with that query's result in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from obsmill import plans
from obsmill.plans.catalogue import discover_jobs
from obsmill.schemas import TABLES
from tests.support.tables import assert_rows

SQL_FILES = sorted(Path(plans.__file__).with_name("sql").glob("*.sql"))


@pytest.fixture(scope="session")
def database(data):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.from_arrow(pq.read_table(f"{data.path}/{name}.parquet")).create(name)
    return connection


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data, database, statement):
    cursor = database.execute(statement.read_text())
    columns = [column[0] for column in cursor.description]
    result_df = discover_jobs()[statement.stem](spark, data.path)
    assert result_df.columns == columns
    assert_rows(result_df, [dict(zip(columns, row)) for row in cursor.fetchall()])
