WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), old_load AS (
    SELECT asin, row_number() OVER (ORDER BY asin) AS old_game_id
    FROM rated WHERE unixReviewTime < 1688169600 GROUP BY asin
), new_load AS (
    SELECT asin, row_number() OVER (ORDER BY asin) AS new_game_id FROM rated GROUP BY asin
)
SELECT asin, old_game_id, new_game_id,
       CASE WHEN old_game_id IS NULL THEN 'new'
            WHEN old_game_id = new_game_id THEN 'same'
            ELSE 'renumbered' END AS status
FROM new_load LEFT JOIN old_load USING (asin)
