WITH RECURSIVE rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), peeled(pass, asin, reviewerID, keep, settled) AS (
    SELECT DISTINCT 0, asin, reviewerID, true, false FROM rated WHERE reviewerID IS NOT NULL
    UNION ALL
    SELECT pass + 1, asin, reviewerID, stays, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY asin),
                        count(*) OVER (PARTITION BY reviewerID)) >= 5 AS stays
        FROM peeled WHERE keep AND NOT settled
    )
)
SELECT asin, count(DISTINCT reviewerID) AS reviewer_count, count(*) AS review_count,
       avg(overall) AS avg_note
FROM rated JOIN peeled USING (asin, reviewerID)
WHERE settled
GROUP BY asin
