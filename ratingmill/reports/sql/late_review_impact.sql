WITH grown AS (
    SELECT _id, asin, overall, unixReviewTime, false AS arrived FROM game_reviews
    UNION ALL
    SELECT DISTINCT _id, asin, overall, unixReviewTime, true FROM review_arrivals
    WHERE _id NOT IN (SELECT _id FROM game_reviews)
)
SELECT asin, count(*) FILTER (NOT arrived) AS published_count,
       count(*) FILTER (arrived) AS late_count,
       avg(overall) FILTER (NOT arrived) AS published_avg, avg(overall) AS corrected_avg,
       min(unixReviewTime) FILTER (arrived) AS oldest_late
FROM grown
WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1711929600
GROUP BY asin
HAVING late_count > 0
