WITH runs AS (
    SELECT DISTINCT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of
    FROM job_runs WHERE job_name = 'daily_refresh'
)
SELECT as_of,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY avg(overall) DESC, asin) AS INTEGER)
           AS place,
       asin, count(*) AS review_count, avg(overall) AS avg_note
FROM runs JOIN game_reviews ON unixReviewTime < as_of
WHERE asin IS NOT NULL AND isfinite(overall)
GROUP BY as_of, asin
QUALIFY place <= 15
