"""Compare each built-in query with its reference SQL on edge-case data and sample data."""

import pytest

from ratingmill.ready_made import QUERIES, plain_sql
from tests.comparison import assert_matches_sql, run_checks_concurrently
from tests.scale import pretending_to_be_huge

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]

# Queries whose joins, windows or row numbering use a different code path for large inputs.
SIZE_DEPENDENT_QUERIES = [
    "backfill_product_summary",
    "batch_product_inspection",
    "bias_adjusted_ratings",
    "co_reviewed_products",
    "daily_refresh",
    "established_product_ratings",
    "first_load",
    "game_ratings_across_editions",
    "guarded_top_products",
    "late_review_impact",
    "point_in_time_enrichment",
    "product_rating_as_of",
    "repair_reviews",
    "retract_edits_from_summary",
    "review_rating_history",
    "reviewer_profiles",
]


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    return run_checks_concurrently(
        request, lambda name: assert_matches_sql(spark, QUERIES[name], awkward_dir)
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir):
    return run_checks_concurrently(
        request, lambda name: assert_matches_sql(spark, QUERIES[name], sample_dir)
    )


@pytest.fixture(scope="module")
def as_for_huge_data(request, spark, awkward_dir):
    with pretending_to_be_huge(spark):
        return run_checks_concurrently(
            request, lambda name: assert_matches_sql(spark, QUERIES[name], awkward_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    def check_query(name):
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(spark, QUERIES[name], empty_dir)
        else:
            assert QUERIES[name](spark, empty_dir).collect() == []

    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(on_awkward_data, name):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
