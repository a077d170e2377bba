WITH rated AS (
    SELECT *, DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) AS review_day
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
), months AS (
    SELECT asin, CAST(date_trunc('month', review_day) AS DATE) AS month_start,
           count(*) AS review_count, sum(overall) AS rating_sum, avg(overall) AS month_avg
    FROM rated GROUP BY ALL
)
SELECT this.asin, this.month_start, this.review_count, this.month_avg,
       max(past.month_avg) FILTER (past.month_start + INTERVAL 1 MONTH = this.month_start)
           AS previous_avg,
       sum(past.rating_sum) / sum(past.review_count) AS running_avg
FROM months AS this JOIN months AS past
  ON past.asin = this.asin AND past.month_start <= this.month_start
GROUP BY ALL
