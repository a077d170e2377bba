WITH rated AS (
    SELECT *, DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) AS review_day
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
), days AS (
    SELECT asin, review_day, count(*) AS day_count, sum(overall) AS rating_sum,
           count(*) FILTER (overall <= 2) AS poor_count
    FROM rated GROUP BY asin, review_day
)
SELECT today.asin, today.review_day, today.day_count, today.poor_count,
       CAST(coalesce(sum(past.poor_count) FILTER (past.review_day >= today.review_day - 30), 0)
            AS BIGINT) AS prior_poor,
       sum(past.rating_sum) / sum(past.day_count) AS avg_before
FROM days AS today LEFT JOIN days AS past
  ON past.asin = today.asin AND past.review_day < today.review_day
WHERE today.poor_count >= 5
GROUP BY today.asin, today.review_day, today.day_count, today.poor_count
HAVING 6 * today.poor_count > prior_poor
