import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel.llm import queries, queries_sql
from evenkeel.llm.tables import EMBEDDINGS, PAGES
from tests.support import assert_same_rows, sample_data_dir


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS, PAGES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, EMBEDDINGS),
    ],
    ids=["url_verdicts", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, query, sql, table):
    data_dir = sample_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.register(table.name, pq.read_table(table.path(data_dir)))
        assert_same_rows(query(spark, data_dir), pa.table(connection.sql(sql)))
