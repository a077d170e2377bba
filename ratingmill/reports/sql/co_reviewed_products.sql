WITH pairs AS (
    SELECT asin, reviewerID, count(*) OVER (PARTITION BY asin) AS reviewers
    FROM game_reviews
    WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND unixReviewTime < 1704067200
    GROUP BY asin, reviewerID
), partners AS (
    SELECT one.asin, other.asin AS other_asin, count(*) AS shared,
           count(*) / (min(one.reviewers + other.reviewers) - count(*)) AS similarity
    FROM pairs AS one JOIN pairs AS other USING (reviewerID)
    WHERE one.asin != other.asin
    GROUP BY one.asin, other.asin
    HAVING shared >= 2
)
SELECT asin, CAST(row_number() OVER ranking AS INTEGER) AS place, other_asin, shared, similarity
FROM partners
WINDOW ranking AS (PARTITION BY asin ORDER BY similarity DESC, other_asin)
QUALIFY place <= 15
