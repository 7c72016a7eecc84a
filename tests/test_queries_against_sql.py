"""Check that each query with a reference SQL statement matches its result in DuckDB."""

import pytest

from adyield import queries
from adyield.queries import crosscheck
from tests.awkward_data import write_tables
from tests.support import (
    assert_matches_sql,
    in_background,
    disable_broadcast_and_coalescing,
    run_queries,
)

QUERIES = queries.get_queries()
EXACT_QUERIES = sorted(set(QUERIES) & crosscheck.names())
APPROXIMATE_QUERIES = sorted(set(QUERIES) - crosscheck.names())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), count=0)


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    def compare(name):
        assert_matches_sql(QUERIES[name](spark, str(data_dir)), name, data_dir)

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    with in_background(
        compare, (item.callspec.params["name"] for item in selected_tests)
    ) as futures:
        yield futures


class SqlComparisonBase:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnSampleData(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(data_root):
        return data_root / "sf0.01"


class TestOnAwkwardDataPlannedLikeALargeInput(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(spark, awkward_dir):
        with disable_broadcast_and_coalescing(spark):
            yield awkward_dir


class TestOnEmptyTables(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(empty_dir):
        return empty_dir


@pytest.fixture(scope="module")
def inexact_answers(spark, awkward_dir, empty_dir):
    return [
        run_queries(
            spark,
            APPROXIMATE_QUERIES,
            str(input_dir),
            lambda df: (df.dtypes, df.collect()),
        )
        for input_dir in (awkward_dir, empty_dir)
    ]


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_schema_is_stable_across_inputs(inexact_answers, name):
    (dtypes, rows), (empty_dtypes, empty_rows) = (
        futures[name].result() for futures in inexact_answers
    )
    assert dtypes == empty_dtypes
    assert rows
    assert len(empty_rows) == (17 if name == "approx_profile" else 0)
