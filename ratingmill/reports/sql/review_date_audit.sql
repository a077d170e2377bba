WITH parsed AS (
    SELECT _id,
           CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                THEN try_strptime(reviewTime, '%m %d, %Y')
                WHEN regexp_full_match(reviewTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(reviewTime, '%Y-%m-%d') END AS written,
           CASE WHEN unixReviewTime BETWEEN 0 AND 4102444799
                THEN DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) END AS epoch_date
    FROM game_reviews
)
SELECT _id, CASE WHEN year(written) BETWEEN 1970 AND 2099 THEN written::DATE END AS text_date,
       epoch_date,
       CASE WHEN text_date IS NULL AND epoch_date IS NULL THEN 'no_date'
            WHEN epoch_date IS NULL THEN 'text_only'
            WHEN text_date IS NULL THEN 'epoch_only'
            ELSE 'differs' END AS finding
FROM parsed
WHERE (text_date = epoch_date) IS NOT TRUE
