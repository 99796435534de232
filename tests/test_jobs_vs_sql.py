"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tallyrx import jobs
from tallyrx.oracles import duckdb_connection, sql_names, sql_text
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

NAMES = sql_names()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, dataset):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), dataset)
    df = getattr(jobs, name)(spark, folder)
    con = duckdb_connection(folder)
    expected = rows_of_duck(con, sql_text(name))
    assert [f.name for f in df.schema.fields] == [d[0] for d in con.execute(sql_text(name)).description]
    assert_same_rows(rows_of_spark(df), expected)
