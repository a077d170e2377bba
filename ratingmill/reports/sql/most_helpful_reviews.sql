WITH rated AS (
    SELECT * FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime < 1704067200
), voted AS (
    SELECT *, CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]{1,18}')
                   THEN CAST(replace(vote, ',', '') AS BIGINT) ELSE 0 END AS votes
    FROM rated
)
SELECT asin, CAST(row_number() OVER ranking AS INTEGER) AS place, _id, votes, overall, summary
FROM voted
WINDOW ranking AS (PARTITION BY asin ORDER BY votes DESC, unixReviewTime DESC, _id)
QUALIFY place <= 2
