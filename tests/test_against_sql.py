"""Check that every query with reference SQL matches the result of that SQL in DuckDB.

Each query runs on sample data, on edge-case data with large-data settings, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from forecourt.catalog import discover_queries, discover_sql_statements
from forecourt.session import clone_session
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, compute_expected_rows


@pytest.fixture(scope="module")
def results(request, spark, scalable_plans_only):
    """Run the selected cases concurrently, since query planning dominates on small data."""
    queries = discover_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    # Run streaming queries on one thread to avoid a race when setting up their Python callbacks.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    large_data_session = clone_session(spark, LARGE_DATA_SETTINGS)

    def run_query(name, session, data_dir):
        result_df = queries[name](session, data_dir)
        return result_df.schema, result_df.toArrow()

    def submit_query(name, data):
        session = large_data_session if data == "awkward_dir" else spark
        data_dir = request.getfixturevalue(data)
        pool = stream_pool if name.startswith("stream_") else batch_pool
        return pool.submit(run_query, name, session, data_dir)

    yield {(case["name"], case["data"]): submit_query(**case) for case in cases}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_sql_statements())
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, data):
    expected = compute_expected_rows(name, request.getfixturevalue(data))
    assert expected.num_rows > 0 or data == "empty_dir"
    schema, actual = results[name, data].result()
    assert_same_rows(actual, expected)
    if name in RESULT_SCHEMAS:
        assert (
            schema.simpleString()
            == StructType.fromDDL(RESULT_SCHEMAS[name]).simpleString()
        )


@pytest.mark.parametrize(
    "name", sorted(RESULT_SCHEMAS.keys() - discover_sql_statements().keys())
)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_reference_sql_matches_schema_on_empty_input(results, name, data):
    schema, _ = results[name, data].result()
    assert (
        schema.simpleString() == StructType.fromDDL(RESULT_SCHEMAS[name]).simpleString()
    )
