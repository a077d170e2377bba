WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), best AS (
    SELECT asin, overall, avg(overall) OVER product AS avg_note,
           max(unixReviewTime) OVER product AS latest_note,
           min(unixReviewTime) OVER product AS oldest_note
    FROM rated
    WINDOW product AS (PARTITION BY asin)
    ORDER BY avg_note DESC, asin, unixReviewTime DESC, overall DESC
    LIMIT 15
)
SELECT dense_rank() OVER (ORDER BY asin) AS game_id, avg_note,
       TRY_CAST(trunc(overall) AS BIGINT) AS user_note, latest_note, oldest_note
FROM best
