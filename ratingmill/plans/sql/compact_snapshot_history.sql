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
           CASE WHEN json_type(record, '$.reviewerID') = 'VARCHAR'
                THEN json_extract_string(record, '$.reviewerID') END AS reviewerID,
           CASE WHEN json_type(record, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(record, '$.overall') AS DOUBLE) END AS overall,
           CASE WHEN json_type(record, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(record, '$.unixReviewTime') AS BIGINT)
           END AS unixReviewTime
    FROM records
), runs AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS run,
           lead(as_of) OVER (ORDER BY as_of) AS next_as_of
    FROM (SELECT DISTINCT as_of FROM bodies)
), held AS (
    SELECT as_of, asin, reviewerID, unixReviewTime, overall, count(*) AS copies
    FROM typed
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT *, run - row_number() OVER (
               PARTITION BY asin, reviewerID, unixReviewTime, overall, copies ORDER BY run) AS spell
    FROM held JOIN runs USING (as_of)
)
SELECT asin, reviewerID, unixReviewTime, overall, copies, min(as_of) AS first_as_of,
       CASE WHEN count(next_as_of) = count(*) THEN max(next_as_of) END AS end_as_of
FROM spells
GROUP BY asin, reviewerID, unixReviewTime, overall, copies, spell
