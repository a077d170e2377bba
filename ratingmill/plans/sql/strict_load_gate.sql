WITH staged AS (
    SELECT CAST(as_of AS BIGINT) AS as_of, turn, count(_id) AS staged_rows,
           count(_id) FILTER (asin IS NULL) AS missing_key,
           count(_id) FILTER (isfinite(overall) IS NOT TRUE) AS bad_rating,
           count(DISTINCT asin) AS games
    FROM (VALUES (1, 1483228800), (2, 1704067200), (3, 0)) AS runs(turn, as_of)
    LEFT JOIN game_reviews ON unixReviewTime < as_of
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN staged_rows = 0 THEN 'empty'
                   WHEN missing_key + bad_rating > 0 THEN 'rejected'
                   ELSE 'published' END AS outcome
    FROM staged
)
SELECT as_of, staged_rows, missing_key, bad_rating, outcome,
       coalesce(arg_max(staged_rows, turn) FILTER (outcome = 'published') OVER so_far, 0)
           AS table_rows,
       coalesce(arg_max(games, turn) FILTER (outcome = 'published') OVER so_far, 0) AS table_games
FROM judged
WINDOW so_far AS (ORDER BY turn)
