WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
)
SELECT _id, asin, count(*) OVER earlier AS prior_count, avg(overall) OVER earlier AS prior_avg,
       max(unixReviewTime) OVER earlier AS prior_latest,
       avg(overall) OVER (PARTITION BY asin) AS avg_note
FROM rated
WINDOW earlier AS (
    PARTITION BY asin ORDER BY unixReviewTime GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
