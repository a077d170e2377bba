WITH runs AS (
    SELECT DISTINCT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of
    FROM job_runs WHERE job_name = 'first_load'
)
SELECT asin, row_number() OVER (ORDER BY min(as_of), asin) AS game_id, min(as_of) AS first_as_of
FROM runs JOIN game_reviews ON unixReviewTime < as_of
WHERE asin IS NOT NULL AND isfinite(overall)
GROUP BY asin
