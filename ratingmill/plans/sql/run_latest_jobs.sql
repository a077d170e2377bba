WITH latest AS (
    SELECT job_name, CAST(floor(epoch_us(max(logical_date)) / 1000000) AS BIGINT) AS as_of
    FROM job_runs WHERE job_name IN ('first_load', 'daily_refresh') GROUP BY job_name
), staged AS (
    SELECT job_name, as_of, _id, asin, overall,
           (asin IS NOT NULL AND isfinite(overall)) IS TRUE AS is_valid
    FROM latest LEFT JOIN game_reviews ON unixReviewTime < as_of
), published AS (
    SELECT * FROM (
        SELECT job_name, asin, avg(overall) OVER (PARTITION BY job_name, asin) AS avg_note
        FROM staged WHERE is_valid
    )
    QUALIFY job_name = 'first_load'
         OR row_number() OVER (PARTITION BY job_name ORDER BY avg_note DESC, asin) <= 15
)
SELECT job_name, as_of, staged_rows, invalid_rows, count(asin) AS published_rows,
       count(DISTINCT asin) AS published_games, max(avg_note) AS best_avg_note
FROM (
    SELECT job_name, as_of, count(_id) AS staged_rows,
           count(_id) FILTER (NOT is_valid) AS invalid_rows
    FROM staged GROUP BY ALL
) LEFT JOIN published USING (job_name)
GROUP BY ALL
