"""Tests that compare sketch estimates and samples against exact results."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingmill.reports import estimates, lookups, queries
from ratingmill.sources.dataset import RUN_TIME, read_reviews
from tests.comparison import assert_same_frames


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reviews(data_dir):
    return pd.read_parquet(f"{data_dir}/game_reviews.parquet")


def test_approx_reviewers_per_product_is_within_tolerance(spark, data_dir, reviews):
    estimated = (
        queries.approx_reviewers_per_product(spark, data_dir)
        .toPandas()
        .set_index("asin")
    )
    reviews_by_product = reviews[reviews.unixReviewTime < RUN_TIME].groupby("asin")
    exact = reviews_by_product.reviewerID.nunique()
    assert estimated.review_count.to_dict() == reviews_by_product.size().to_dict()
    assert ((estimated.reviewers.sort_index() - exact).abs() <= 0.05 * exact).all()


def test_approx_six_month_reach_is_within_tolerance(spark, data_dir, reviews):
    dated_reviews = reviews[reviews.unixReviewTime.between(0, RUN_TIME - 1)]
    review_months = pd.to_datetime(dated_reviews.unixReviewTime, unit="s").dt.to_period(
        "M"
    )
    rows = queries.approx_six_month_reach(spark, data_dir).collect()
    assert sorted(pd.Period(row.month_start, "M") for row in rows) == sorted(
        set(review_months)
    )
    for row in rows:
        end_month = pd.Period(row.month_start, "M")
        window_reviews = dated_reviews[review_months.between(end_month - 5, end_month)]
        assert row.review_count == len(window_reviews)
        assert row.reviewers == pytest.approx(
            window_reviews.reviewerID.nunique(), rel=0.05
        )
        assert row.products == pytest.approx(window_reviews.asin.nunique(), rel=0.05)


def test_approx_review_time_quantiles_are_within_rank_tolerance(
    spark, data_dir, reviews
):
    rated_reviews = reviews[
        (reviews.unixReviewTime < RUN_TIME) & (reviews.overall.abs() < math.inf)
    ]
    times_by_asin = {
        asin: group.to_numpy()
        for asin, group in rated_reviews.groupby("asin").unixReviewTime
    }
    rows = queries.approx_review_time_quantiles(spark, data_dir).collect()
    assert {row.asin: row.review_count for row in rows} == {
        k: len(v) for k, v in times_by_asin.items()
    }
    for asin, count, *quantiles in rows:
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in times_by_asin[asin]
            assert (times_by_asin[asin] < quantile).sum() <= (
                probability + 0.01
            ) * count + 1
            assert (times_by_asin[asin] <= quantile).sum() >= (
                probability - 0.01
            ) * count - 1


def test_approx_most_reviewed_products_finds_heavy_hitters(spark, data_dir, reviews):
    counts = reviews.asin.value_counts()
    estimated_counts = dict(
        queries.approx_most_reviewed_products(spark, data_dir).collect()
    )
    assert set(counts[counts >= 0.005 * counts.sum()].index) <= set(estimated_counts)
    for asin, estimate in estimated_counts.items():
        assert counts[asin] >= 0.004 * counts.sum()
        assert abs(estimate - counts[asin]) <= 0.001 * counts.sum()


def test_most_reviewed_is_empty_when_all_asins_are_null(spark, awkward_dir):
    null_asin_df = read_reviews(spark, awkward_dir).where("asin IS NULL")
    assert estimates.estimate_most_reviewed(null_asin_df).collect() == []


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    total = 300_000
    reviews = spark.range(total).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN '' "
        "WHEN id % 300 = 5 THEN 'too rare' ELSE string(id) END AS asin",
        "string(id) AS reviewerID",
        "1D AS overall",
        "id AS unixReviewTime",
    )
    most_reviewed = dict(estimates.estimate_most_reviewed(reviews).collect())
    assert most_reviewed == pytest.approx(
        {"hot": total / 3, "": total / 200}, abs=total / 1000
    )
    hot_key_df = reviews.where("asin = 'hot'")
    reviewer_count = estimates.estimate_reviewers(hot_key_df, total).first().reviewers
    assert reviewer_count == pytest.approx(total / 3, 0.05)
    assert estimates.estimate_reach(reviews, total).first().reviewers == pytest.approx(
        total, 0.05
    )
    quantiles = estimates.estimate_review_time_quantiles(hot_key_df, total).first()[2:]
    assert quantiles == pytest.approx(
        (0.1 * total, 0.5 * total, 0.9 * total), abs=0.01 * total
    )


def test_preview_samples_are_unbiased_and_cover_every_product(spark, data_dir, reviews):
    samples = queries.sample_reviews_per_product(spark, data_dir).toPandas()
    counts = reviews.asin.value_counts()
    assert samples.groupby("asin").sample_no.apply(sorted).to_dict() == {
        asin: [1, 2][:count] for asin, count in counts.items()
    }
    assert samples._id.is_unique
    assert (samples.review_count == samples.asin.map(counts)).all()
    positions = reviews.set_index("_id").sort_index().groupby("asin").cumcount() + 0.5
    mean_position = (samples._id.map(positions) / samples.review_count).mean()
    assert abs(mean_position - 0.5) <= 1.2 / math.sqrt(len(samples))


def test_preview_samples_depend_on_seed_but_not_row_order(spark, awkward_dir):
    reviews = read_reviews(spark, awkward_dir)
    samples = lookups.sample_previews(reviews)
    assert_same_frames(
        lookups.sample_previews(reviews.repartition(5, F.reverse("_id"))), samples
    )
    assert not lookups.sample_previews(reviews, seed=1).exceptAll(samples).isEmpty()
