WITH letters AS (
    SELECT string_agg(chr(code), '' ORDER BY code) AS typed,
           string_agg(chr(code + 65248), '' ORDER BY code) AS wide
    FROM (SELECT range::INTEGER AS code FROM range(48, 123))
    WHERE regexp_matches(chr(code), '[0-9A-Za-z]')
), plain AS (
    SELECT *,
           translate(regexp_replace(asin, '[ \t\r\n\x{A0}\x{3000}]', '', 'g'),
                     (SELECT typed || wide FROM letters),
                     (SELECT upper(typed || typed) FROM letters)) AS key,
           CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                THEN try_strptime(reviewTime, '%m %d, %Y')
                WHEN regexp_full_match(reviewTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(reviewTime, '%Y-%m-%d') END AS written
    FROM game_reviews
), candidates AS (
    SELECT *,
           if(regexp_full_match(key, '[0-9]{1,10}'), lpad(key, 10, '0'), key) AS meant,
           CASE WHEN unixReviewTime BETWEEN 315532800 AND 4102444799 THEN NULL
                WHEN unixReviewTime // 1000 BETWEEN 315532800 AND 4102444799 THEN 'milliseconds'
                WHEN epoch(written) BETWEEN 315532800 AND 4102444799 THEN 'written_date'
           END AS time_repair
    FROM plain
), decided AS (
    SELECT *, if(asin != meant AND meant IN (SELECT asin FROM game_reviews), 'key', NULL) AS fix
    FROM candidates
)
SELECT _id, if(fix IS NULL, asin, meant) AS asin,
       CASE time_repair WHEN 'milliseconds' THEN unixReviewTime // 1000
                        WHEN 'written_date' THEN epoch(written)::BIGINT
                        ELSE unixReviewTime END AS unixReviewTime,
       concat_ws(',', fix, time_repair) AS repairs
FROM decided
WHERE fix IS NOT NULL OR time_repair IS NOT NULL
