WITH RECURSIVE lines AS (
    SELECT line_id, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS record
    FROM review_documents
), nodes(line_id, path, type, value) AS (
    SELECT line_id, CAST(NULL AS VARCHAR), json_type(record), record FROM lines
    UNION ALL
    SELECT line_id, concat_ws('.', parent.path, field.key), field.type, field.value
    FROM (SELECT * FROM nodes WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS field
), presence AS (
    SELECT path, (SELECT count(*) FROM lines WHERE json_type(record) = 'OBJECT')
                 - count(DISTINCT line_id) AS absent
    FROM nodes GROUP BY path
)
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN type = 'DOUBLE' THEN 'float'
            ELSE lower(type) END AS kind,
       count(DISTINCT line_id) AS documents, absent
FROM nodes JOIN presence USING (path)
GROUP BY ALL
