WITH RECURSIVE lines AS (
    SELECT CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS record FROM review_documents
), timed AS (
    SELECT record,
           CASE WHEN json_type(record, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(record, '$.unixReviewTime') AS BIGINT)
           END AS unixReviewTime
    FROM lines WHERE json_type(record) = 'OBJECT'
), nodes(unixReviewTime, path, type, value) AS (
    SELECT unixReviewTime, field.key, field.type, field.value
    FROM timed, json_each(record) AS field
    WHERE unixReviewTime < 1704067200
      AND field.key NOT IN ('_id', 'summary', 'verified', 'reviewText', 'reviewTime')
    UNION ALL
    SELECT unixReviewTime, parent.path || '.' || field.key, field.type, field.value
    FROM (SELECT * FROM nodes WHERE type IN ('OBJECT', 'ARRAY')) AS parent,
         json_each(parent.value) AS field
)
SELECT unixReviewTime, path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN json_extract_string(value, '$') END AS text_value,
       CASE WHEN kind = 'number' THEN TRY_CAST(value AS DOUBLE) END AS number_value
FROM nodes
WHERE type NOT IN ('OBJECT', 'ARRAY') OR CAST(value AS VARCHAR) IN ('{}', '[]')
