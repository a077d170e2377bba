WITH bodies AS (
    SELECT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS parsed
    FROM snapshot_files
), records AS (
    SELECT * FROM (SELECT as_of, unnest(json_extract(parsed, '$[*]')) AS record FROM bodies)
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT as_of,
           CASE WHEN json_type(record, '$.asin') = 'VARCHAR'
                THEN json_extract_string(record, '$.asin') END AS asin,
           CASE WHEN json_type(record, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(record, '$.overall') AS DOUBLE) END AS overall,
           CASE WHEN json_type(record, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(record, '$.unixReviewTime') AS BIGINT)
           END AS unixReviewTime
    FROM records
)
SELECT asin, unixReviewTime, overall, count(*) FILTER (as_of = 1701388800) AS old_copies,
       count(*) FILTER (as_of = 1704067200) AS new_copies,
       CASE WHEN new_copies < old_copies THEN 'removed'
            WHEN unixReviewTime < 1701388800 THEN 'backdated'
            ELSE 'added' END AS change
FROM typed
WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime IS NOT NULL
GROUP BY asin, unixReviewTime, overall
HAVING old_copies != new_copies
