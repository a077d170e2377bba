WITH rated AS (
    SELECT *, DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) AS review_day
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
), days AS (
    SELECT asin, review_day, count(*) AS day_count, sum(overall) AS rating_sum,
           CAST(review_day - INTERVAL 6 MONTH AS DATE) AS from_day
    FROM rated GROUP BY asin, review_day
)
SELECT today.asin, today.review_day, today.day_count, today.from_day,
       CAST(sum(past.day_count) AS BIGINT) AS trailing_count,
       sum(past.rating_sum) / sum(past.day_count) AS trailing_avg
FROM days AS today JOIN days AS past
  ON past.asin = today.asin AND past.review_day BETWEEN today.from_day AND today.review_day
GROUP BY ALL
