SELECT _id, asin,
       concat_ws(
           ',',
           CASE WHEN asin IS NULL THEN 'missing_key' END,
           CASE WHEN overall IS NULL THEN 'missing_rating' END,
           CASE WHEN NOT isfinite(overall) THEN 'non_finite_rating' END,
           CASE WHEN unixReviewTime IS NULL THEN 'missing_time' END
       ) AS reasons
FROM game_reviews
WHERE reasons != ''
