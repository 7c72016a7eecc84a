import duckdb
import pyarrow.parquet as pq
import pytest

from adyield.llm import crosscheck, queries
from adyield.llm.__main__ import main
from adyield.llm.queries import QUERIES
from tests.llm.support import get_physical_plan
from tests.support import in_background

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

SQL_BY_QUERY = {
    queries.url_verdicts: crosscheck.URL_VERDICTS,
    queries.nearest_embeddings: crosscheck.NEAREST_EMBEDDINGS,
    queries.benchmark_contamination: crosscheck.BENCHMARK_CONTAMINATION,
    queries.chat_perspectives: crosscheck.CHAT_PERSPECTIVES,
}
SHUFFLE_FREE_QUERIES = [
    queries.byte_bpe_round_trip,
    queries.unigram_token_counts,
    queries.benchmark_contamination,
    queries.url_verdicts,
]


@pytest.fixture(scope="module")
def on_empty_tables(spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(data_root / f"sf0.001/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    with in_background(
        lambda query: query(spark, str(data_dir)).collect(), QUERIES
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(SQL_BY_QUERY[query])
    result_df = query(spark, str(data_dir))
    assert result_df.columns == expected.columns
    rows = [tuple(row.values()) for row in result_df.toArrow().to_pylist()]
    assert rows and sorted(rows, key=repr) == sorted(expected.fetchall(), key=repr)


@pytest.mark.parametrize(
    "query", SHUFFLE_FREE_QUERIES, ids=lambda query: query.__name__
)
def test_row_wise_queries_do_not_shuffle(spark, data_root, query):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert "html" not in plan and "source" not in plan


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


def test_cli_writes_all_result_rows(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", str(data_dir), output_path])
    assert (
        spark.read.parquet(output_path).count()
        == pq.read_metadata(data_dir / "pages.parquet").num_rows
    )
