"""Test each exact query against its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bedpulse.catalog import QUERIES
from bedpulse.statements import list_statement_names
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.support import collect_as_dicts, assert_same_rows, run_reference_query

EXACT_QUERIES = [
    name
    for name in QUERIES
    if name in list_statement_names() or name in REFERENCE_IMPLEMENTATIONS
]

# These queries choose between a broadcast join and a shuffle join based on input size.
SIZE_DEPENDENT_QUERIES = [
    "hourly_status_backfill",
    "stream_hourly_status",
    "notice_cache_age",
    "notice_refresh_schedule",
    "directory_delistings",
    "directory_duplicate_groups",
    "delivery_lag",
    "realtime_region_backfill",
    "reporting_gaps",
    "bed_count_outliers",
    "nearest_available_er",
    "saturation_hotspots",
]


def expected_rows(name: str, data_dir: str) -> list[dict]:
    return (
        list(REFERENCE_IMPLEMENTATIONS[name](data_dir))
        if name in REFERENCE_IMPLEMENTATIONS
        else run_reference_query(name, data_dir)
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Tiny Spark jobs mostly wait, so run them concurrently."""

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_as_dicts(QUERIES[name](spark, data_dir))

    callspecs = [
        test.callspec
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    cases = [(spec.params["name"], spec.params["tables"]) for spec in callspecs]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference(request, results, name, tables):
    expected = expected_rows(name, request.getfixturevalue(tables))
    assert expected
    assert_same_rows(results.pop((name, tables)).result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, empty_dir, name, tables):
    expected = expected_rows(name, empty_dir) if name in EXACT_QUERIES else []
    assert_same_rows(results.pop((name, tables)).result(), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_with_broadcast_disabled(
    spark, nothing_is_small, odd_dir, name
):
    assert_same_rows(QUERIES[name](spark, odd_dir), expected_rows(name, odd_dir))
