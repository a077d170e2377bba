"""Product clustering by rating distribution, such as highly rated, average or polarized."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.functions.ratings import is_on_scale
from ratingmill.models import UNLIMITED_ITERATIONS
from ratingmill.operators.selection import filter_rated_before
from ratingmill.schema import STARS
from ratingmill.sources.scratch import store
from ratingmill.sources.tables import empty_frame

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
NUM_INITIALIZATIONS = 3

# The fit has converged when no centroid moves further than this in an iteration.
TOLERANCE = 5e-3

_SHARE_COLUMNS = [f"share_{star}" for star in STARS]


def cluster_products(
    reviews: DataFrame, as_of: int, num_clusters: int = 5
) -> DataFrame:
    """Cluster products by their shares of one- to five-star ratings.

    Returns asin, review_count, cluster_id and the squared distance to the cluster centroid.
    Clusters are numbered from 1 in descending order of mean rating.
    """
    shares = (
        F.expr(f"count_if(floor(overall) = {s}) / count(*) AS share_{s}") for s in STARS
    )
    products = store(
        filter_rated_before(reviews, as_of)
        .filter(is_on_scale(F.col("overall")))
        .groupBy("asin")
        .agg(F.expr("count(*) AS review_count"), *shares)
    )
    if not products.rows:
        schema = "asin string, review_count bigint, cluster_id int, distance double"
        return empty_frame(reviews.sparkSession, schema)

    # Use one point per product. Weighting distinct distributions would be cheaper, but
    # centroid initialization ignores weights and would miss the most common ones.
    points = VectorAssembler(inputCols=_SHARE_COLUMNS, outputCol="features").transform(
        products.frame
    )
    # The block solver fails when there are fewer distinct distributions than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=UNLIMITED_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    models = (k_means.setSeed(seed).fit(points) for seed in range(NUM_INITIALIZATIONS))
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    # The fitted centroids lag one assignment step behind, so recompute them (one row per cluster).
    mean_stars = F.expr(" + ".join(f"{star} * mean_share_{star}" for star in STARS))
    centroids = (
        assigned.groupBy("prediction")
        .agg(*(F.avg(share).alias(f"mean_{share}") for share in _SHARE_COLUMNS))
        .withColumn(
            "cluster_id", F.row_number().over(Window.orderBy(-mean_stars, "prediction"))
        )
    )
    distance = " + ".join(f"pow({share} - mean_{share}, 2)" for share in _SHARE_COLUMNS)
    return assigned.join(F.broadcast(centroids), "prediction").selectExpr(
        "asin", "review_count", "cluster_id", f"{distance} AS distance"
    )
