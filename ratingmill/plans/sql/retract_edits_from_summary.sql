WITH deciding AS (
    SELECT * FROM review_edits WHERE edit_type IN ('replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY edited_at DESC, edit_id DESC) = 1
), both_states AS (
    SELECT false AS is_new, asin, overall, unixReviewTime FROM game_reviews
    UNION ALL
    SELECT true, asin, overall, unixReviewTime FROM game_reviews ANTI JOIN deciding USING (_id)
    UNION ALL
    SELECT true, asin, overall, unixReviewTime FROM deciding WHERE edit_type = 'replace'
)
SELECT asin, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
       avg(overall) FILTER (is_new) AS avg_note,
       max(unixReviewTime) FILTER (is_new) AS latest_note,
       min(unixReviewTime) FILTER (is_new) AS oldest_note
FROM both_states
WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1714521600
GROUP BY asin
