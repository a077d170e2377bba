WITH RECURSIVE rated AS (
    SELECT asin, reviewerID, overall, avg(overall) OVER () AS mean FROM game_reviews
    WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND isfinite(overall)
      AND unixReviewTime < 1704067200
), sweeps(sweep, asin, reviewerID, overall, mean, product_offset, reviewer_offset) AS (
    SELECT 0, *, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM rated
    UNION ALL
    SELECT sweep + 1, asin, reviewerID, overall, mean, new_offset,
           sum(overall - mean - new_offset) OVER reviewer / (count(*) OVER reviewer + 2)
    FROM (
        SELECT *, sum(overall - mean - reviewer_offset) OVER product / (count(*) OVER product + 2)
                      AS new_offset
        FROM sweeps WHERE sweep < 10
        WINDOW product AS (PARTITION BY asin)
    )
    WINDOW reviewer AS (PARTITION BY reviewerID)
)
SELECT asin, count(*) AS review_count, avg(overall) AS avg_note,
       min(mean + product_offset) AS adjusted_note
FROM sweeps
WHERE sweep = 10
GROUP BY asin
