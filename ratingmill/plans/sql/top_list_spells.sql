WITH runs AS (
    SELECT DISTINCT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of
    FROM job_runs WHERE job_name = 'daily_refresh'
), periods AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS turn,
           CAST(epoch(CAST(make_timestamp(as_of * 1000000) AS DATE) - INTERVAL 6 MONTH) AS BIGINT)
               AS boundary
    FROM runs
), listed AS (
    SELECT as_of, turn, asin,
           CAST(row_number() OVER (PARTITION BY as_of ORDER BY avg(overall) DESC, asin) AS INTEGER)
               AS place
    FROM periods JOIN game_reviews ON unixReviewTime >= boundary AND unixReviewTime < as_of
    WHERE asin IS NOT NULL AND isfinite(overall)
    GROUP BY as_of, turn, asin
    QUALIFY place <= 15
)
SELECT asin, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS runs,
       min(place) AS best_place
FROM (SELECT *, turn - row_number() OVER (PARTITION BY asin ORDER BY turn) AS spell FROM listed)
GROUP BY asin, spell
