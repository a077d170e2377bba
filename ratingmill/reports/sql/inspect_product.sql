WITH matches AS (
    SELECT *, row_number() OVER (ORDER BY unixReviewTime DESC NULLS LAST, _id) AS place
    FROM game_reviews WHERE asin = '0000000042'
)
SELECT CAST(coalesce(place, 1) AS INTEGER) AS sample_no, review_count,
       _id, asin, overall, unixReviewTime, summary, reviewText
FROM (SELECT count(*) AS review_count FROM matches) LEFT JOIN matches ON place <= 2
