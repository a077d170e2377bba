WITH grown AS (
    SELECT _id, asin, overall, unixReviewTime, false AS arrived FROM game_reviews
    UNION ALL
    SELECT DISTINCT _id, asin, overall, unixReviewTime, true FROM review_arrivals
    WHERE _id NOT IN (SELECT _id FROM game_reviews)
)
SELECT CASE WHEN unixReviewTime BETWEEN 0 AND 1714521599
            THEN strftime(make_timestamp(unixReviewTime * 1000000), '%Y-%m')
            ELSE 'undated' END AS review_month,
       count(*) AS review_count, count(*) FILTER (arrived) AS added_count,
       count(DISTINCT asin) AS product_count
FROM grown
GROUP BY review_month
