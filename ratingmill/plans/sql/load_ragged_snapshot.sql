WITH bodies AS (
    SELECT CAST(floor(epoch_us(logical_date) / 1000000) AS BIGINT) AS as_of,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS parsed
    FROM snapshot_files
), records AS (
    SELECT * FROM (SELECT as_of, unnest(json_extract(parsed, '$[*]')) AS record FROM bodies)
    WHERE json_type(record) = 'OBJECT'
)
SELECT field.key AS column_name, count(*) FILTER (field.type != 'NULL') AS filled_rows,
       (SELECT count(*) FROM records WHERE as_of = 1704067200) AS total_rows
FROM records, json_each(record) AS field
WHERE as_of = 1704067200
GROUP BY field.key
