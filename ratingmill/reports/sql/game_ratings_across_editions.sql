WITH RECURSIVE reviews AS (
    SELECT asin, overall,
           if(reviewerID IS NOT NULL AND reviewText != '',
              min(_id) OVER (PARTITION BY reviewerID, unixReviewTime, reviewText), _id) AS review
    FROM game_reviews
    WHERE asin IS NOT NULL AND unixReviewTime < 1704067200
), links AS (
    SELECT DISTINCT a.asin, b.asin AS other FROM reviews a JOIN reviews b USING (review)
), reached AS (
    SELECT asin, other FROM links
    UNION
    SELECT reached.asin, links.other FROM reached JOIN links ON links.asin = reached.other
), games AS (
    SELECT asin, min(other) AS group_asin, count(*) AS group_size FROM reached GROUP BY asin
), ratings AS (
    SELECT group_asin, group_size, review, avg(overall) AS overall
    FROM reviews JOIN games USING (asin)
    WHERE isfinite(overall)
    GROUP BY ALL
)
SELECT group_asin, group_size, count(*) AS review_count, avg(overall) AS avg_note
FROM ratings
GROUP BY ALL
