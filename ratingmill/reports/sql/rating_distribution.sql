WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
)
SELECT asin,
       count(*) FILTER (trunc(overall) = 1) AS stars_1,
       count(*) FILTER (trunc(overall) = 2) AS stars_2,
       count(*) FILTER (trunc(overall) = 3) AS stars_3,
       count(*) FILTER (trunc(overall) = 4) AS stars_4,
       count(*) FILTER (trunc(overall) = 5) AS stars_5,
       count(*) FILTER (trunc(overall) NOT BETWEEN 1 AND 5) AS stars_other,
       median(overall) AS median_note
FROM rated
GROUP BY asin
