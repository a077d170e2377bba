"""Evaluate models on holdout reviews and on synthetic reviews with known patterns."""

import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from ratingmill.models import (
    profiles,
    queries,
    recommendations,
    suspicion,
    topics,
    volume,
    wording,
)
from ratingmill.run_time import months_before
from ratingmill.schema import RATING_FIELDS
from ratingmill.sources.dataset import COLLECTION_END, RUN_TIME, read_reviews
from ratingmill.sources.scratch import store
from tests.builders import RATINGS_SCHEMA, frame, max_shuffle_rows, make_reviews
from tests.comparison import assert_rows, assert_same_frames
from tests.scale import pretending_to_be_huge

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def sample(sample_dir):
    return pd.read_parquet(f"{sample_dir}/game_reviews.parquet").set_index("_id")


@pytest.fixture(scope="module")
def past(sample):
    return sample[sample.unixReviewTime < RUN_TIME]


@pytest.fixture(scope="module")
def future(sample):
    return sample[sample.unixReviewTime >= RUN_TIME]


def filter_valid_ratings(reviews):
    return reviews[reviews.overall.between(1, 5)]


def error(predicted, reviews):
    return np.sqrt(((predicted - filter_valid_ratings(reviews).overall) ** 2).mean())


@pytest.mark.parametrize(("size", "bar"), [("sf0.01", 0.99), ("sf0.1", 0.95)])
def test_predicted_ratings_beat_product_mean_baseline(spark, samples_root, size, bar):
    reviews = pd.read_parquet(f"{samples_root}/{size}/game_reviews.parquet").set_index(
        "_id"
    )
    history = reviews[reviews.unixReviewTime < RUN_TIME]
    holdout = reviews[reviews.unixReviewTime >= RUN_TIME]
    result = queries.predict_ratings(spark, f"{samples_root}/{size}").toPandas()
    predicted = result.set_index("_id").predicted_note
    training = filter_valid_ratings(history).dropna(subset=["asin", "reviewerID"])
    baseline = holdout.asin.map(training.groupby("asin").overall.mean()).fillna(
        training.overall.mean()
    )
    assert sorted(predicted.index) == sorted(holdout.index)
    assert predicted.between(1, 5).all()
    assert error(predicted, holdout) <= bar * error(baseline, holdout)


def test_ratings_from_text_beat_global_mean_baseline(spark, sample_dir, sample, past):
    predictions = (
        queries.rating_from_text(spark, sample_dir).toPandas().set_index("_id")
    )
    target_reviews = sample.drop(filter_valid_ratings(past).index)
    assert predictions.reason.to_dict() == {
        review_id: "holdout" if 1 <= rating <= 5 else "repair"
        for review_id, rating in target_reviews.overall.items()
    }
    assert predictions.predicted_note.between(1, 5).all()
    global_mean = filter_valid_ratings(past).overall.mean()
    assert error(predictions.predicted_note, target_reviews) <= 0.8 * error(
        global_mean, target_reviews
    )


def test_text_model_does_not_truncate_long_text_and_handles_null_text(spark):
    training = [
        {"reviewText": "great", "overall": 5.0},
        {"summary": "Awful!", "overall": 1.0},
    ] * 20
    filler = "1234567890 " * 5000
    texts = [filler + "GREAT", filler + "awful", None]
    unrated_df = make_reviews(spark, [{"reviewText": text} for text in texts])
    predictions_df = wording.predict_ratings_from_text(
        make_reviews(spark, training), unrated_df
    ).orderBy("_id")
    assert predictions_df.toPandas().predicted_note.tolist() == pytest.approx(
        [5, 1, 3], abs=0.3
    )
    fallback_df = wording.predict_ratings_from_text(make_reviews(spark, []), unrated_df)
    assert_rows(fallback_df.select("predicted_note"), [(3.0,)] * 3)


def test_recommendations_beat_popularity_baseline(spark, sample_dir, past, future):
    by_reviewer = (
        queries.recommend_products(spark, sample_dir).toPandas().groupby("reviewerID")
    )
    training = past.dropna(subset=["asin", "reviewerID"])
    reviewed = training.groupby("reviewerID").asin.agg(set).to_dict()
    recommended = by_reviewer.asin.agg(set).to_dict()
    assert by_reviewer.place.agg(sorted).to_dict() == dict.fromkeys(
        reviewed, list(range(1, 16))
    )
    assert all(
        len(recommended[reviewer] - seen) == 15 for reviewer, seen in reviewed.items()
    )

    popular = training.groupby("asin").reviewerID.nunique().nlargest(100).index
    baseline = {
        r: set([asin for asin in popular if asin not in seen][:15])
        for r, seen in reviewed.items()
    }
    holdout = (
        future[future.reviewerID.isin(reviewed)].groupby("reviewerID").asin.agg(set)
    )
    hits, baseline_hits = (
        sum(bool(recs[r] & actual) for r, actual in holdout.items())
        for recs in (recommended, baseline)
    )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_use_oldest_reviews_of_similar_reviewer(spark):
    products = ["rare", *(f"old{n}" for n in range(8))]
    rows = [
        {"reviewerID": "a", "asin": asin, "unixReviewTime": -age * SECONDS_PER_DAY}
        for age, asin in enumerate(products)
    ]
    rows += [{"reviewerID": "b", "asin": "rare"}]
    rows += [{"reviewerID": f"other{n}", "asin": f"new{n}"} for n in range(200)]
    recommended = recommendations.recommend(make_reviews(spark, rows), as_of=1, k=8)
    assert_rows(
        recommended.where("reviewerID = 'b'"),
        [("b", n + 1, f"old{n}") for n in range(8)],
    )


def test_recommends_all_unreviewed_products_when_fewer_than_k_remain(spark, as_if_huge):
    reviewed = {"all": range(40), "most": range(38), "one": [0], None: [99]}
    rows = [
        {"reviewerID": reviewer, "asin": f"P{n}", "unixReviewTime": -n}
        for reviewer, products in reviewed.items()
        for n in products
    ]
    recommended = recommendations.recommend(
        make_reviews(spark, rows), as_of=1
    ).toPandas()
    assert recommended.groupby("reviewerID").size().to_dict() == {"most": 2, "one": 15}
    assert set(recommended[recommended.reviewerID == "most"].asin) == {"P38", "P39"}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_have_lower_inertia_than_modal_rating_baseline(
    spark, samples_root, size
):
    data_dir = f"{samples_root}/{size}"
    result = (
        queries.cluster_rating_profiles(spark, data_dir).toPandas().set_index("asin")
    )
    reviews = pd.read_parquet(
        f"{data_dir}/game_reviews.parquet", columns=list(RATING_FIELDS)
    )
    rated = filter_valid_ratings(reviews[reviews.unixReviewTime < RUN_TIME])
    distributions = pd.crosstab(
        rated.asin, rated.overall.astype(int), normalize="index"
    )

    def compute_squared_distances(labels):
        return (
            (distributions - distributions.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    assert set(result.cluster_id) == {1, 2, 3, 4, 5}
    assert result.review_count.to_dict() == rated.asin.value_counts().to_dict()
    assert result.distance.to_dict() == pytest.approx(
        compute_squared_distances(result.cluster_id).to_dict()
    )
    assert (
        result.distance.sum()
        <= 0.95 * compute_squared_distances(distributions.idxmax(axis=1)).sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    reviews = frame(
        spark,
        RATINGS_SCHEMA,
        [("A", 1.5, 0), ("B", 1.0, 0), ("C", 5.0, 0), ("D", 9.0, 0)],
    )
    clusters = profiles.cluster_products(reviews, as_of=1)
    assert_rows(clusters, [("A", 1, 2, 0.0), ("B", 1, 2, 0.0), ("C", 1, 1, 0.0)])
    assert_rows(profiles.cluster_products(reviews, as_of=0), [])


def test_forecast_beats_last_quarter_baseline(spark, sample_dir, past, future):
    result = (
        queries.forecast_review_volume(spark, sample_dir).toPandas().set_index("asin")
    )

    def count_by_product(reviews):
        return reviews.asin.value_counts().reindex(
            past.asin.dropna().unique(), fill_value=0
        )

    last_quarter = count_by_product(
        past[past.unixReviewTime >= months_before(RUN_TIME, 3)]
    )
    actual = count_by_product(future[future.unixReviewTime < COLLECTION_END])
    assert result.last_quarter.to_dict() == last_quarter.to_dict()
    assert (result.forecast - actual).abs().mean() <= 0.97 * (
        last_quarter - actual
    ).abs().mean()


def test_forecast_is_finite_and_has_no_data_leakage(spark, awkward_dir):
    reviews = read_reviews(spark, awkward_dir)
    forecast = volume.forecast_next_quarter(reviews, RUN_TIME)
    history_only_forecast = volume.forecast_next_quarter(
        reviews.where(f"unixReviewTime < {RUN_TIME}"), RUN_TIME
    )
    assert_same_frames(forecast, history_only_forecast)
    assert forecast.toPandas().forecast.between(0, 1000).all()


def test_sentiment_is_scored_per_topic_within_a_review(spark):
    rng = random.Random(5)
    background_rows = [
        {
            "asin": f"P{rng.randrange(12)}",
            "overall": rating,
            "reviewText": f"I found the {rng.choice(['music', 'servers'])} {opinion}.",
        }
        for rating, opinion in [(5.0, "lovely"), (1.0, "dire")] * 80
    ]
    target_rows = [
        {
            "overall": 2.0,
            "reviewText": "Lovely music, and yet dire servers. Simply dire.",
        },
        {"overall": 3.0, "summary": "The servers are not lovely"},
        {
            "overall": 4.0,
            "reviewText": f"The music comes in the box. {'1 ' * 9000}Lovely music",
        },
    ]
    negated_rows = [
        {
            "asin": "Y",
            "overall": 1.0,
            "reviewText": f"I {negation} find lovely the music",
        }
        for negation in ("didn't", "don't", "didn’t", "DON’T")
    ]
    rows = background_rows + negated_rows + [row | {"asin": "X"} for row in target_rows]
    topics_df = topics.explain_ratings(make_reviews(spark, rows), as_of=1)
    assert_rows(
        topics_df.where("asin = 'Y'").select("topic", "criticised"), [("music", 4)]
    )
    assert_rows(
        topics_df.where("asin = 'X'").drop("asin"),
        [
            ("music", 2, 2, 0, 3.0, 3.0, 0.0, "praised"),
            ("servers", 2, 0, 2, 2.5, 3.0, -1.0, "criticised"),
        ],
    )


def test_every_noun_shared_by_five_products_is_a_topic(spark):
    nouns = [
        "zz" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), 2400)
    ]
    opinions = [(5.0, "lovely"), (1.0, "dire")]
    rows = [
        {
            "asin": f"{noun}{n}",
            "overall": rating,
            "reviewText": f"The {noun} is {opinion}",
        }
        for index, noun in enumerate(nouns)
        for n in range(5 if index < 2300 else 4)
        for rating, opinion in opinions
    ]
    topics_df = topics.explain_ratings(make_reviews(spark, rows), as_of=1)
    assert_rows(topics_df.select("topic").distinct(), zip(nouns[:2300]))


def test_topic_extraction_does_not_shuffle_per_review_tokens(spark, monkeypatch):
    shuffle_row_counts = []

    def store_spy(df, *metrics):
        shuffle_row_counts.append(max_shuffle_rows(df))
        return store(df, *metrics)

    monkeypatch.setattr(topics, "store", store_spy)
    filler = " ".join(f"zz{letter}" for letter in ascii_lowercase)
    rows = [
        {
            "asin": f"P{n}",
            "overall": rating,
            "reviewText": f"The music is {opinion}. " * 9 + filler,
        }
        for n in range(400)
        for rating, opinion in [(5.0, "lovely"), (1.0, "dire")]
    ]
    topics_df = store_spy(
        topics.explain_ratings(make_reviews(spark, rows), as_of=1)
    ).frame
    assert_rows(
        topics_df.select("topic", "praised", "criticised"), [("music", 1, 1)] * 400
    )
    words_per_task = len(ascii_lowercase) + 5
    assert max(shuffle_row_counts) <= max(
        len(rows), words_per_task * spark.sparkContext.defaultParallelism
    )


def test_topic_sentiment_matches_on_small_and_large_lexicon_paths(spark):
    rng = random.Random(5)
    polarities = {"music": 0, "décor": 0, "story": 0, "lovely": 1, "dire": -1}
    tokens = [*polarities, "not", "isn’t", ".", *["so"] * 8]
    rows = [
        {"_id": str(n), "reviewText": " ".join(rng.choices(tokens, k=n % 60))}
        for n in range(300)
    ]
    rows += [
        rows[59],
        rows[58] | {"_id": None},
        rows[58] | {"_id": None},
        {"_id": "no text"},
    ]
    reviews = make_reviews(spark, rows)
    lexicon = store(frame(spark, "word string, tone int", polarities.items()))
    expected = topics.score_topic_sentiment(reviews, lexicon).collect()
    assert len(expected) > 300
    with pretending_to_be_huge(spark):
        assert_rows(
            topics.score_topic_sentiment(reviews, lexicon), map(tuple, expected)
        )


def test_review_topics_include_main_game_aspects(spark, sample_dir):
    result = (
        queries.review_topics(spark, sample_dir).select("topic").distinct().toPandas()
    )
    assert {"price", "servers", "music", "story"} <= set(result.topic)


def test_injected_rating_manipulators_get_highest_suspicion_scores(spark):
    rng = random.Random(5)
    legitimate_rows = [
        {
            "reviewerID": f"R{reviewer}",
            "asin": f"P{game}",
            "overall": rng.choice([3.0, 4.0, 4.0, 5.0]),
            "unixReviewTime": rng.randrange(900) * SECONDS_PER_DAY,
        }
        for reviewer in range(150)
        for game in rng.sample(range(20), rng.randint(1, 8))
    ]
    review_bombing_rows = [
        {
            "reviewerID": f"raider{n}",
            "asin": target,
            "overall": 1.0,
            "unixReviewTime": day * SECONDS_PER_DAY,
        }
        for n in range(5)
        for target, day in (("P1", 99), ("P2", 198))
    ]
    inflated_rows = [
        {"reviewerID": "booster", "asin": f"own{n}", "overall": 5.0} for n in range(6)
    ]
    duplicate_rows = [legitimate_rows[0]] * 9
    reviews = make_reviews(
        spark, legitimate_rows + review_bombing_rows + inflated_rows + duplicate_rows
    )
    scores_df = suspicion.score_reviewers(reviews, 1000 * SECONDS_PER_DAY)
    scores = scores_df.toPandas().set_index("reviewerID")
    assert len(scores) == 156
    assert scores.score.between(0, 1).all()
    assert set(scores.score.nlargest(6).index) == {
        "booster",
        *(f"raider{n}" for n in range(5)),
    }
    assert scores.main_sign["raider0"] == "pile_on"
    assert scores.repeat_share["R0"] == 0
