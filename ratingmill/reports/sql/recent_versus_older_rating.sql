WITH rated AS (
    SELECT *, unixReviewTime >= 1688169600 AS is_recent FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
)
SELECT asin, count(*) FILTER (NOT is_recent) AS older_count,
       count(*) FILTER (is_recent) AS recent_count,
       avg(overall) FILTER (NOT is_recent) AS older_avg,
       avg(overall) FILTER (is_recent) AS recent_avg,
       CASE WHEN older_count = 0 THEN 'new'
            WHEN recent_count = 0 THEN 'dormant'
            WHEN abs(recent_avg - older_avg) <= 1e-9 THEN 'steady'
            WHEN recent_avg > older_avg THEN 'up'
            ELSE 'down' END AS trend
FROM rated
GROUP BY asin
