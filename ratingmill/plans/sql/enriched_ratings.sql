WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
)
SELECT dense_rank() OVER (ORDER BY asin) AS game_id,
       avg(overall) OVER product AS avg_note,
       TRY_CAST(trunc(overall) AS BIGINT) AS user_note,
       max(unixReviewTime) OVER product AS latest_note,
       min(unixReviewTime) OVER product AS oldest_note
FROM rated
WINDOW product AS (PARTITION BY asin)
