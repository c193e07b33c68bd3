"""Tests for the named queries, checked against reference SQL and hand-computed examples."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rooftally.queries.catalog import equivalent_sql, named_queries, names_with_sql
from tests.builders import write_landing
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.worked_examples import EXAMPLES

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Together these queries cover every plan that depends on the size of a group or joined table.
SIZE_DEPENDENT_QUERIES = (
    "assign_districts_from_files",
    "build_listing_history",
    "county_monthly_trend",
    "fill_missing_coordinates",
    "link_property_records",
    "listing_conversion",
    "local_iqr_outliers",
    "nearest_district_for_unmatched",
    "outlier_impact",
    "rate_at_contract",
    "relisting_spells",
    "segment_summaries_strict",
    "stream_outlier_alerts",
    "time_on_market_survival",
)

# Queries with custom handling of nulls, duplicates and unexpected files.
DIRTY_DATA_QUERIES = (
    "check_delivery_drift",
    "coerce_sold_fields",
    "column_type_profile",
    "district_label_audit",
    "extract_manifest",
    "month_end_inventory",
    "price_cut_activity",
    "quality_by_file",
    "reconcile_feeds",
    "repair_coordinates",
    "repeat_sale_pairs",
    "reporting_lag",
    "revision_changes",
    "time_on_market_survival",
    "top_agents",
)

# Queries that return rows or initialise state even when the input tables are empty.
EMPTY_INPUT_QUERIES = (
    "apply_month_revisions",
    "column_type_profile",
    "district_coverage",
    "iqr_report",
    "missing_months",
    "null_profile",
    "rate_coverage",
    "reporting_window",
    "stream_month_revisions",
)


@pytest.fixture(scope="module")
def started():
    return {}


def assert_scalable(df):
    plan = physical_plan(df)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
    return df


@pytest.fixture
def side_by_side(request, started, name):
    """Return a function that runs a callback for the test's query.

    On small inputs, Spark scheduling overhead dominates the runtime, so the first case of a test runs
    the queries for all its selected cases concurrently. Each case still reports its own failure.
    """
    test_name = request.node.originalname

    def run(callback):
        if test_name not in started:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(5) as pool:
                started[test_name] = {
                    query_name: pool.submit(callback, query_name)
                    for query_name in query_names
                }
        started[test_name][name].result()

    return run


@pytest.fixture
def check(spark, side_by_side, monkeypatch):
    """Return a function that compares the test's query with its reference SQL.

    Queries without reference SQL are tested in depth elsewhere and only need a non-empty result here.
    The result and every checkpointed or written intermediate DataFrame must have no unscalable plan nodes.
    """
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(assert_scalable(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(assert_scalable(df)))
    )

    def check_query(query_name, data_dir):
        result = assert_scalable(named_queries()[query_name](spark, data_dir))
        if query_name in names_with_sql():
            assert_matches_sql(result, equivalent_sql(query_name), data_dir)
        else:
            assert result.collect()

    return lambda data_dir: side_by_side(
        lambda query_name: check_query(query_name, data_dir)
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(spark, side_by_side, tmp_path):
    def check_query(query_name):
        example = EXAMPLES[query_name]
        result = named_queries()[query_name](
            spark, write_landing(tmp_path / query_name, **example.tables)
        )
        assert_rows_equal(result.where(example.where), example.expected)

    side_by_side(check_query)


@pytest.mark.parametrize("name", names_with_sql())
def test_query_matches_reference_sql_on_sample_data(check, small_market):
    check(small_market)


@pytest.mark.parametrize(
    "name",
    [*DIRTY_DATA_QUERIES, *sorted(named_queries().keys() - set(names_with_sql()))],
)
def test_query_handles_dirty_data(check, odd_market):
    check(odd_market)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_handles_dirty_data_with_large_data_plans(
    check, odd_market, large_data_plans
):
    check(odd_market)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_handles_empty_tables(check, tmp_path):
    check(write_landing(tmp_path))
