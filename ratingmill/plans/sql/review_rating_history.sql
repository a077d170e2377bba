WITH steps AS (
    SELECT _id, edited_at, edit_type, asin, overall
    FROM review_edits WHERE edit_type IN ('replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY _id, edited_at ORDER BY edit_id DESC) = 1
    UNION ALL
    SELECT _id, NULL, 'replace', asin, overall FROM game_reviews
), periods AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY _id ORDER BY edited_at NULLS FIRST) AS valid_to
    FROM steps
)
SELECT _id,
       CAST(row_number() OVER (PARTITION BY _id ORDER BY edited_at NULLS FIRST) AS INTEGER)
           AS version_no,
       asin, overall, edited_at AS valid_from, valid_to
FROM periods
WHERE edit_type = 'replace'
