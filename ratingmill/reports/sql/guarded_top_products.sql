WITH rated AS (
    SELECT *, unixReviewTime // 86400 AS day_no
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
), raids AS (
    SELECT asin, day_no
    FROM (SELECT asin, day_no, count(*) AS poor FROM rated WHERE overall <= 2 GROUP BY ALL)
    QUALIFY poor >= 5 AND 6 * poor > coalesce(sum(poor) OVER (
        PARTITION BY asin ORDER BY day_no RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)
), votes AS (
    SELECT asin, overall
    FROM rated
    WHERE reviewerID IS NOT NULL AND overall BETWEEN 1 AND 5
      AND NOT (overall <= 2 AND (asin, day_no) IN (SELECT (asin, day_no) FROM raids))
    QUALIFY row_number() OVER (
        PARTITION BY asin, reviewerID ORDER BY unixReviewTime DESC, _id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY avg(overall) DESC, count(*) DESC, asin))::INTEGER AS place,
       asin, count(*) AS vote_count, avg(overall) AS vote_avg
FROM votes
GROUP BY asin
HAVING count(*) >= 5
QUALIFY place <= 15
