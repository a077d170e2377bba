WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), marked AS (
    SELECT asin, overall, reviewerID IS NULL OR row_number() OVER newest_first = 1 AS is_vote
    FROM rated
    WINDOW newest_first AS (PARTITION BY asin, reviewerID ORDER BY unixReviewTime DESC, _id DESC)
)
SELECT asin, count(*) AS review_count, avg(overall) AS avg_note,
       count(*) FILTER (is_vote) AS vote_count, avg(overall) FILTER (is_vote) AS vote_avg
FROM marked
GROUP BY asin
