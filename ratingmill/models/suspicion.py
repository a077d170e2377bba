"""Reviewer anomaly scores for detecting rating manipulation.

There is no labeled training data, so the score measures how far a reviewer deviates from the
population on several signals. A high score warrants manual review but is not proof of abuse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import clamp_to_scale, is_on_scale
from ratingmill.functions.times import review_day
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import count_and_sum
from ratingmill.reports.reviewers import with_peer_statistics
from ratingmill.reports.trends import POOR_RATING, review_bombing_dates
from ratingmill.schema import HIGHEST_RATING, RATING_FIELDS
from ratingmill.sources.scratch import store

# Weight of each signal in the score. A signal is the share of a reviewer's reviews matching:
#   burst         written on a day when they had already reviewed another product
#   pile_on       a poor rating on a day when the product was review-bombed
#   boost         a top rating for a product with so few other reviews that it could rank highly
#   repeat        an additional review of a product they had already reviewed
#   off_scale     a rating outside 1 to 5, which skews a mean more than any valid rating can
#   disagreement  a rating far from other reviewers' mean for the product
SIGNAL_WEIGHTS = {
    "burst": 1.0,
    "pile_on": 1.5,
    "boost": 1.0,
    "repeat": 0.5,
    "off_scale": 0.5,
    "disagreement": 1.5,
}

# A product with fewer other reviews than this is easy to boost, and has no consensus.
PEER_COUNT_THRESHOLD = 3

# Minimum deviation from the peer mean, in stars, that counts as disagreement.
PEER_DEVIATION_THRESHOLD = 1.75

# Pseudocount of unflagged reviews added per reviewer, to limit the effect of a single outlier.
SMOOTHING_COUNT = 3

# Cap each signal's z-score so that no single signal dominates the score.
MAX_Z_SCORE = 8.0


def score_reviewers(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each reviewer's review_count, signal shares, score from 0 to 1 and main_sign.

    If none of a reviewer's signals is above average, the score is 0 and main_sign is null.
    """
    shares = [f"{signal}_share" for signal in SIGNAL_WEIGHTS]
    signal_shares = store(
        _compute_signal_shares(reviews, as_of),
        {
            share: F.expr(f"array(avg({share}), stddev_pop({share}))")
            for share in shares
        },
    )
    subscores = {}
    for signal, weight in SIGNAL_WEIGHTS.items():
        mean, stddev = signal_shares.metrics[f"{signal}_share"]
        z_score = (F.col(f"{signal}_share") - (mean or 0.0)) / (stddev or 1.0)
        subscores[signal] = weight * F.least(
            F.greatest(z_score, F.lit(0)), F.lit(MAX_Z_SCORE)
        )
    score = sum(subscores.values()) / (MAX_Z_SCORE * sum(SIGNAL_WEIGHTS.values()))
    top_signal = F.greatest(
        *(
            F.struct(subscores[signal], F.lit(signal).alias("sign"))
            for signal in subscores
        )
    )
    scored = signal_shares.frame.withColumn("score", score)
    return scored.withColumn(
        "main_sign", F.when(F.col("score") > 0, top_signal["sign"])
    )


def _compute_signal_shares(reviews: DataFrame, as_of: int) -> DataFrame:
    rating = F.col("overall")
    # Deduplicate so that reviews imported twice don't count against the reviewer.
    deduplicated = (
        filter_rated_before(reviews, as_of)
        .select("reviewerID", *RATING_FIELDS)
        .distinct()
    )
    rated = deduplicated.select(
        "asin",
        "reviewerID",
        review_day().alias("review_day"),
        clamp_to_scale(rating).alias("overall"),
        (~is_on_scale(rating)).alias("is_off_scale"),
    )
    bombing_dates = review_bombing_dates(reviews, as_of).withColumn(
        "is_bombed", F.lit(True)
    )
    per_product = (
        join_lookup(rated, bombing_dates, ["asin", "review_day"], "left")
        .groupBy("reviewerID", "asin")
        .agg(
            *count_and_sum(),
            F.expr("min(review_day) AS review_day"),
            F.expr(f"count_if(is_bombed AND overall <= {POOR_RATING}) AS pile_on"),
            F.expr(f"count_if(overall = {HIGHEST_RATING}) AS top_ratings"),
            F.expr("count_if(is_off_scale) AS off_scale"),
        )
    )
    is_outlier = (
        f"abs(rating_sum / review_count - peer_mean) >= {PEER_DEVIATION_THRESHOLD}"
    )
    disagrees = f"peer_count >= {PEER_COUNT_THRESHOLD} AND {is_outlier}"
    per_day = (
        with_peer_statistics(per_product)
        .groupBy("reviewerID", "review_day")
        .agg(
            F.expr("sum(review_count) AS review_count"),
            F.expr("count(*) - 1 AS burst"),
            F.expr("sum(pile_on) AS pile_on"),
            F.expr(
                f"sum(if(peer_count < {PEER_COUNT_THRESHOLD}, top_ratings, 0)) AS boost"
            ),
            F.expr("sum(review_count - 1) AS repeat"),
            F.expr("sum(off_scale) AS off_scale"),
            F.expr(f"sum(if({disagrees}, review_count, 0)) AS disagreement"),
        )
    )
    shares = (
        F.expr(
            f"sum({signal}) / (sum(review_count) + {SMOOTHING_COUNT}) AS {signal}_share"
        )
        for signal in SIGNAL_WEIGHTS
    )
    return per_day.groupBy("reviewerID").agg(
        F.expr("sum(review_count) AS review_count"), *shares
    )
