WITH grown AS (
    SELECT _id, asin, overall, unixReviewTime, false AS arrived FROM game_reviews
    UNION ALL
    SELECT DISTINCT _id, asin, overall, unixReviewTime, true FROM review_arrivals
    WHERE _id NOT IN (SELECT _id FROM game_reviews)
), rated AS (
    SELECT * FROM grown
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1714521600
)
SELECT dense_rank() OVER (ORDER BY asin) AS game_id,
       avg(overall) OVER product AS avg_note,
       TRY_CAST(trunc(overall) AS BIGINT) AS user_note,
       max(unixReviewTime) OVER product AS latest_note,
       min(unixReviewTime) OVER product AS oldest_note
FROM rated
WINDOW product AS (PARTITION BY asin)
