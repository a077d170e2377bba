WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), compared AS (
    SELECT *, avg(overall) OVER anyone_else AS peer_mean
    FROM rated
    WINDOW anyone_else AS (
        PARTITION BY asin ORDER BY reviewerID
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS product_count,
       avg(overall) AS avg_note, max(unixReviewTime) AS latest_note,
       min(unixReviewTime) AS oldest_note, avg(peer_mean) AS peer_avg
FROM compared
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
