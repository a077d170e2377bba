"""Regression tests for the physical plan properties that keep reports efficient at scale."""

import re

import pytest

from ratingmill.operators.joins import find_new_records
from ratingmill.plans.cleaning import deduplicate_reviews
from ratingmill.reports import products, queries
from ratingmill.sources.dataset import RUN_TIME, read_reviews
from ratingmill.sources.scratch import store
from ratingmill.sources.tables import KeyedTable
from tests.builders import max_shuffle_rows, get_physical_plan
from tests.comparison import assert_rows


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_product_summary_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, awkward_dir
):
    plan = get_physical_plan(queries.product_summary(spark, awkward_dir))
    assert (
        "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint>" in plan
    )
    assert f"LessThan(unixReviewTime,{RUN_TIME})" in plan
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 1


def test_product_lookup_uses_predicate_pushdown(spark, awkward_dir):
    assert "EqualTo(asin,0000000042)" in get_physical_plan(
        queries.product_lookup(spark, awkward_dir)
    )


def test_top_products_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(queries.top_products(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.most_helpful_reviews,
        queries.sample_reviews_per_product,
        queries.weighted_top_products_by_year,
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.six_month_split, 0),
        (queries.review_date_audit, 0),
        (queries.recent_versus_older_rating, 1),
        (queries.approx_reviewers_per_product, 1),
        (queries.rating_distribution, 1),
        (queries.monthly_rating_trend, 2),
        (queries.trailing_six_month_rating, 2),
        (queries.review_bombing_days, 2),
    ],
)
def test_reports_have_expected_shuffle_count(spark, awkward_dir, query, expected):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert count_shuffles(plan) == expected
    assert "reviewText" not in plan
    assert "Python" not in plan


def test_style_struct_is_pruned_to_platform_field(spark, awkward_dir):
    plan = get_physical_plan(queries.platform_year_totals(spark, awkward_dir))
    assert "style:struct<platform:string>" in plan


def test_point_in_time_enrichment_scans_source_once_with_hot_keys(
    spark, awkward_dir, as_if_huge
):
    plan = get_physical_plan(queries.point_in_time_enrichment(spark, awkward_dir))
    assert "_hot_hash" in plan
    assert plan.count("game_reviews.parquet") == 1


def test_rating_as_of_filters_to_requested_products_before_window(spark, awkward_dir):
    plan = get_physical_plan(queries.product_rating_as_of(spark, awkward_dir))
    assert re.search(r"Window.*Exchange.*BroadcastHashJoin LeftSemi", plan, re.DOTALL)


def test_deduplication_does_not_sort_or_shuffle_unique_reviews(spark, awkward_dir):
    plan = get_physical_plan(deduplicate_reviews(read_reviews(spark, awkward_dir)))
    plan_above_first_scan = plan[: plan.index("Scan parquet")]
    assert "LeftAnti" in plan_above_first_scan
    assert not re.search("Sort|Exchange", plan_above_first_scan)


def test_median_of_high_cardinality_ratings_uses_hot_key_path(spark, as_if_huge):
    df = spark.range(1000).selectExpr(
        "'P' AS asin", "id / 8 AS overall", "0 AS unixReviewTime"
    )
    star_counts_df = products.count_stars(df, 1)
    assert "_hot_hash" in get_physical_plan(star_counts_df)
    assert_rows(star_counts_df, [("P", 8, 8, 8, 8, 8, 960, 499.5 / 8)])


def test_incremental_batch_does_not_shuffle_entire_table(spark, tmp_path, as_if_huge):
    existing_df = spark.range(20_000)
    batch_df = spark.range(19_900, 20_100)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(existing_df)
    table.upsert(batch_df)
    for df in (
        table.read(store(batch_df)),
        table.read(),
        find_new_records(batch_df, existing_df, "id"),
    ):
        assert 200 <= max_shuffle_rows(df) < 1000
