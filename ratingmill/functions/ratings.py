"""Validation and conversion expressions for a review's product key, rating and timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingmill.schema import HIGHEST_RATING, LOWEST_RATING


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinity. Never returns null, so it is safe to negate."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_rated() -> Column:
    """Check whether a review has a product key and a finite rating. Never returns null."""
    return F.col("asin").isNotNull() & is_finite(F.col("overall"))


def is_on_scale(rating: Column) -> Column:
    """Check whether a rating is in the range [1, 5]. Never returns null."""
    return rating.isNotNull() & rating.between(LOWEST_RATING, HIGHEST_RATING)


def clamp_to_scale(rating: Column) -> Column:
    """Clamp a rating to the range [1, 5]."""
    return F.greatest(
        F.least(rating, F.lit(float(HIGHEST_RATING))), F.lit(float(LOWEST_RATING))
    )


def whole_rating(rating: Column) -> Column:
    """Truncate a rating toward zero, returning null if it does not fit in a bigint."""
    return F.when(rating < 2.0**63, rating.try_cast("long"))


def validation_errors() -> Column:
    """Return a review's comma-separated validation errors, or an empty string if it is valid."""
    rating = F.col("overall")
    return F.concat_ws(
        ",",
        F.when(F.isnull("asin"), "missing_key"),
        F.when(rating.isNull(), "missing_rating").when(
            ~is_finite(rating), "non_finite_rating"
        ),
        F.when(F.isnull("unixReviewTime"), "missing_time"),
    )
