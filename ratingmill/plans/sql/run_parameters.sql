SELECT run_id, CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of,
       CAST(epoch(CAST(make_timestamp(as_of * 1000000) AS DATE) - INTERVAL 6 MONTH) AS BIGINT)
           AS six_months_back,
       strftime(make_timestamp(as_of * 1000000), '%Y%m%dT%H%M%S') AS run_label
FROM job_runs
