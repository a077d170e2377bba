WITH rated AS (
    SELECT *, DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) AS review_day
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
), scored AS (
    SELECT CAST(year(review_day) AS INTEGER) AS review_year, asin, count(*) AS review_count,
           avg(overall) AS avg_note, (sum(overall) + 10 * min(year_avg)) / (count(*) + 10) AS score
    FROM (SELECT *, avg(overall) OVER (PARTITION BY year(review_day)) AS year_avg FROM rated)
    GROUP BY review_year, asin
)
SELECT review_year, CAST(row_number() OVER ranking AS INTEGER) AS place,
       asin, review_count, avg_note, score
FROM scored
WINDOW ranking AS (PARTITION BY review_year ORDER BY round(score, 9) DESC, asin)
QUALIFY place <= 15
