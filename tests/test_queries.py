"""Tests that validate catalog queries against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from cartcast.queries import get_query_catalog, get_reference_sql
from tests.compare import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_reference_sql,
)

QUERIES = get_query_catalog()
STATED_IN_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Reports that return a fixed number of rows even when the click log is empty.
FIXED_ROW_COUNTS = {
    "approx_cardinality_report": 26,
    "approx_quartiles": 24,
    "conversion_rate": 1,
    "correlation_matrix": 676,
    "describe_columns": 16,
    "duplicate_audit": 1,
    "feature_correlation": 400,
    "log_loss": 5,
    "missing_by_column": 26,
    "missing_vs_label": 26,
    "profile_click_log": 78,
    "sample_missing_profile": 26,
    "select_training_days": 3,
    "split_sizes": 5,
}
EMPTY_WITHOUT_CLICKS = (
    "approx_frequent_keys",
    "assemble_features",
    "brand_rate",
    "build_entity_history",
    "fill_from_history",
    "head_rows",
    "histogram",
    "impute_gender",
    "merge_late_clicks",
    "property_tfidf",
    "read_click_log",
    "refresh_daily_counts",
    "write_submission",
)


class QueryResult(NamedTuple):
    frame: DataFrame
    rows: list[tuple]


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the class's selected queries, run concurrently since one small query leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return QueryResult(df, collect_rows(df))

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def data_dir(request):
    return request.getfixturevalue(request.cls.folder)


class TestOnTypicalRows:
    folder = "small_dir"

    @pytest.mark.parametrize("name", STATED_IN_SQL)
    def test_query_matches_reference_sql_without_cross_joins(
        self, results, data_dir, name
    ):
        df, rows = results[name].result()
        expected_dtypes, expected_rows = run_reference_sql(
            get_reference_sql(QUERIES[name]), data_dir
        )
        assert df.dtypes == expected_dtypes
        assert_same_rows(rows, expected_rows)
        assert not [
            operator for operator in UNSCALABLE_STEPS if operator in physical_plan(df)
        ]


@pytest.mark.usefixtures("as_if_large")
class TestOnOddRowsWithoutBroadcasts(TestOnTypicalRows):
    folder = "odd_dir"


class TestWithoutClicks:
    folder = "empty_dir"

    @pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
    def test_fixed_size_report_has_only_zeros_and_nulls(self, results, name):
        rows = results[name].result().rows
        assert len(rows) == FIXED_ROW_COUNTS[name]
        assert {
            value for row in rows for value in row if not isinstance(value, str)
        } <= {0, None}

    @pytest.mark.parametrize("name", EMPTY_WITHOUT_CLICKS)
    def test_query_returns_no_rows(self, results, name):
        assert results[name].result().rows == []


def test_every_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}`" not in docs_text or query.__doc__ not in docs_text
    ] == []
