WITH deliveries AS (
    SELECT _id, (stored_at AT TIME ZONE 'UTC')::DATE AS stored_day,
           CASE WHEN unixReviewTime BETWEEN 0 AND 4102444799
                THEN stored_day - DATE '1970-01-01' - unixReviewTime // 86400 END AS days_late,
           row_number() OVER (PARTITION BY _id) = 1 AS is_first
    FROM review_arrivals
)
SELECT stored_day, count(DISTINCT _id) AS review_count, count(*) FILTER (NOT is_first) AS repeats,
       count(*) FILTER (is_first AND days_late IS NULL) AS undated,
       count(*) FILTER (is_first AND days_late < 0) AS postdated,
       count(*) FILTER (is_first AND days_late > 0) AS late,
       avg(days_late) FILTER (is_first AND days_late > 0) AS avg_days_late,
       (max(days_late) FILTER (days_late > 0))::INTEGER AS max_days_late
FROM deliveries
GROUP BY stored_day
