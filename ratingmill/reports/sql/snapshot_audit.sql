WITH bodies AS (
    SELECT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS parsed
    FROM snapshot_files
), records AS (
    SELECT * FROM (SELECT as_of, unnest(json_extract(parsed, '$[*]')) AS record FROM bodies)
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT as_of, record,
           CASE WHEN json_type(record, '$.asin') = 'VARCHAR'
                THEN json_extract_string(record, '$.asin') END AS asin,
           CASE WHEN json_type(record, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(record, '$.overall') AS DOUBLE) END AS overall,
           CASE WHEN json_type(record, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(record, '$.unixReviewTime') AS BIGINT)
           END AS unixReviewTime
    FROM records
)
SELECT as_of, files, unreadable_files, count(record) AS records,
       count(record) FILTER (unixReviewTime IS NULL) AS bad_time,
       count(record) FILTER (unixReviewTime >= as_of) AS past_cutoff,
       count(record) FILTER (asin IS NULL OR isfinite(overall) IS NOT TRUE) AS bad_value,
       count(record) FILTER (list_has_any(
           json_keys(record), ['_id', 'summary', 'verified', 'reviewText', 'reviewTime']
       )) AS leaked_fields
FROM (
    SELECT as_of, count(*) AS files,
           count(*) FILTER (json_type(parsed) IS DISTINCT FROM 'ARRAY') AS unreadable_files
    FROM bodies GROUP BY as_of
) LEFT JOIN typed USING (as_of)
GROUP BY as_of, files, unreadable_files
