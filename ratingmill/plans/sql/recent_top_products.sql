WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall)
      AND unixReviewTime BETWEEN 1688169600 AND 1704067199
)
SELECT CAST(row_number() OVER (ORDER BY avg(overall) DESC, asin) AS INTEGER) AS place, asin,
       count(*) AS review_count, avg(overall) AS avg_note,
       max(unixReviewTime) AS latest_note, min(unixReviewTime) AS oldest_note
FROM rated
GROUP BY asin
QUALIFY place <= 15
