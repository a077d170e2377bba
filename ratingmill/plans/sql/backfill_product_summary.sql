WITH runs AS (
    SELECT DISTINCT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of
    FROM job_runs WHERE job_name = 'first_load'
)
SELECT as_of, asin, row_number() OVER (PARTITION BY as_of ORDER BY asin) AS game_id,
       count(*) AS review_count, avg(overall) AS avg_note,
       max(unixReviewTime) AS latest_note, min(unixReviewTime) AS oldest_note
FROM runs JOIN game_reviews ON unixReviewTime < as_of
WHERE asin IS NOT NULL AND isfinite(overall)
GROUP BY as_of, asin
