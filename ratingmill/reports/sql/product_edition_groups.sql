WITH RECURSIVE telling AS (
    SELECT DISTINCT asin, reviewerID, unixReviewTime, reviewText
    FROM game_reviews WHERE asin IS NOT NULL AND reviewText != ''
), links AS (
    SELECT DISTINCT one.asin, other.asin AS linked
    FROM telling AS one JOIN telling AS other USING (reviewerID, unixReviewTime, reviewText)
), reach(asin, reached) AS (
    SELECT DISTINCT asin, asin FROM game_reviews WHERE asin IS NOT NULL
    UNION
    SELECT reach.asin, linked FROM reach JOIN links ON links.asin = reached
)
SELECT asin, min(reached) AS group_asin, count(*) AS group_size FROM reach GROUP BY asin
