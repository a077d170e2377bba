"""Predict ratings from review text using ridge regression on hashed bag-of-words features."""

from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import clamp_to_scale, is_on_scale
from ratingmill.functions.text import combined_review_text, words
from ratingmill.models import UNLIMITED_ITERATIONS
from ratingmill.operators.spreading import repartition_small_scan
from ratingmill.schema import MIDDLE_RATING

# Feature hashing fixes the number of model weights regardless of vocabulary size.
WORD_BUCKETS = 2**16

# L2 penalty on the weights, in units of one review's squared error.
RIDGE_PENALTY = 1.0

# Training stops when the gradient or the recent improvement falls to this fraction of the loss.
TOLERANCE = 1e-3


def predict_ratings_from_text(training: DataFrame, unrated: DataFrame) -> DataFrame:
    """Fit a model on `training` and add a predicted_note from 1 to 5 to `unrated`.

    The prediction depends only on a review's full summary and reviewText.
    """
    count, lowest, highest = training.agg(
        F.count("*"), F.min("overall"), F.max("overall")
    ).first()
    if lowest == highest:
        return unrated.withColumn(
            "predicted_note", F.lit(lowest if count else MIDDLE_RATING)
        )
    regression = LinearRegression(
        labelCol="overall",
        predictionCol="predicted_note",
        regParam=RIDGE_PENALTY / count,
        standardization=False,
        solver="l-bfgs",
        maxIter=UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
    )
    texts = repartition_small_scan(training.select("overall", "summary", "reviewText"))
    examples = _with_features(texts).select("overall", "features")
    # Cache the features: fitting reads its input several times, and tokenisation is expensive.
    examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression.fit(examples)
    finally:
        examples.unpersist()
    predicted_note = clamp_to_scale(F.col("predicted_note")).alias("predicted_note")
    return model.transform(_with_features(unrated)).select(
        *unrated.columns, predicted_note
    )


def propose_ratings(reviews: DataFrame, as_of: int) -> DataFrame:
    """Train on valid ratings before `as_of` and predict a rating for all remaining reviews.

    The reason column is "repair" if the review's own rating is missing or out of range, and
    "holdout" if it is valid and can be used to evaluate the model.
    """
    is_valid = is_on_scale(F.col("overall"))
    is_training = (
        is_valid & F.isnotnull("unixReviewTime") & (F.col("unixReviewTime") < as_of)
    )
    predictions = predict_ratings_from_text(
        reviews.filter(is_training), reviews.filter(~is_training)
    )
    reason = F.when(is_valid, "holdout").otherwise("repair")
    return predictions.select("_id", reason.alias("reason"), "predicted_note")


def _with_features(reviews: DataFrame) -> DataFrame:
    # Use binary term frequencies. With raw counts, rare words in a long text would have such small
    # normalised values that the solver would barely converge.
    hasher = HashingTF(
        inputCol="_words", outputCol="_used", numFeatures=WORD_BUCKETS, binary=True
    )
    # Scale to unit norm, so a long review isn't rated more extremely than a similar short one.
    normalizer = Normalizer(inputCol="_used", outputCol="features")
    tokenised = reviews.withColumn("_words", words(combined_review_text()))
    return normalizer.transform(hasher.transform(tokenised))
