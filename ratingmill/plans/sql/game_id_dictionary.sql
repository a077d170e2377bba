WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
)
SELECT asin, row_number() OVER (ORDER BY asin) AS game_id FROM rated GROUP BY asin
