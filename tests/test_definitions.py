"""Test exact queries against their reference SQL definitions, using sample, edge-case and empty inputs."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerloom.queries.catalog import get_all_queries
from ledgerloom.queries.definitions import (
    load_sql_definition,
    has_sql_definition,
    render_sql_template,
)
from ledgerloom.session import settings_applied
from tests import awkward_data
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, write_inputs

QUERIES = get_all_queries()
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("query_columns.toml").read_text()
)

# Queries with columns that SQL cannot reproduce, such as the load time: (SQL for the other columns, omitted columns).
_FROM_STAGED = "WITH staged AS {{ staged_payments }} FROM "
PARTIAL_SQL_DEFINITIONS = {
    "stage_payments": ("FROM {{ staged_payments }}", ["transaction_id"]),
    "quarantine_rejects": ("FROM {{ rejected_payments }}", ["reject_id"]),
    "merge_new_payments": (
        "FROM {{ merged_payments }}",
        ["transaction_sk", "created_at"],
    ),
    "merge_new_accounts": ("FROM {{ merged_accounts }}", ["created_at"]),
    "merge_new_customers": (
        "FROM {{ merged_customers }}",
        ["source_system", "created_at"],
    ),
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if has_sql_definition(name) or name in PARTIAL_SQL_DEFINITIONS
]
EMPTY_INPUT_ROW_COUNTS = {
    "null_profile": 1,
    "duplicate_profile": 1,
    "profile_raw_payments": 1,
    "pareto_summary": 1,
    "risk_summary": 1,
    "dormant_summary": 1,
    "transaction_summary": 1,
    "high_value_thresholds": 1,
    "business_metrics_report": 1,
    "rfm_correlation": 3,
    "reconcile_feature_mart": 5,
    "row_counts": 6,
    "check_column_domains": 22,
}


def run_query_and_check_columns(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        EXPECTED_COLUMNS[name].split()
    )
    return result_df


def matches_definition(spark, name, folder):
    template, extra_columns = PARTIAL_SQL_DEFINITIONS.get(name) or (
        load_sql_definition(name),
        [],
    )
    assert_matches_sql(
        run_query_and_check_columns(spark, name, folder),
        folder,
        render_sql_template(template),
        extra_columns,
    )


def gives_no_data_rows(spark, name, folder):
    assert len(
        run_query_and_check_columns(spark, name, folder).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def submit_checks(request, spark, check, folder, settings=None):
    """Run ``check`` concurrently for the selected tests that use a fixture, since small queries are latency-bound."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_check(name):
        session = spark.newSession()
        with settings_applied(session, settings or {}):
            check(session, name, folder)

    # Run streaming queries on one thread, because PySpark's initialization for the first stream is not thread-safe.
    batch_pool = ThreadPoolExecutor(max_workers=3)
    streaming_pool = ThreadPoolExecutor(max_workers=1)
    yield {
        name: (streaming_pool if name.startswith("stream_") else batch_pool).submit(
            run_check, name
        )
        for name in query_names
    }
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, tmp_path_factory):
    folder = awkward_data.write(tmp_path_factory.mktemp("awkward"))
    yield from submit_checks(
        request, spark, matches_definition, folder, LARGE_DATA_SETTINGS
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    yield from submit_checks(request, spark, matches_definition, data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    yield from submit_checks(
        request,
        spark,
        gives_no_data_rows,
        write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


# Queries without a SQL definition always run here, so that every query's schema is checked in every run.
@pytest.mark.parametrize(
    "name",
    [
        pytest.param(n, marks=pytest.mark.exhaustive) if n in QUERIES_WITH_SQL else n
        for n in QUERIES
    ],
)
def test_schema_and_row_count_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
