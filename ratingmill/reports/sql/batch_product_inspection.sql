WITH products AS (
    SELECT asin, count(*) AS review_count,
           list(_id ORDER BY unixReviewTime DESC NULLS LAST, _id)[1:2] AS newest
    FROM game_reviews GROUP BY asin
)
SELECT request_id, asin, coalesce(review_count, 0) AS review_count,
       newest[1] AS first_id, newest[2] AS second_id
FROM lookup_requests LEFT JOIN products USING (asin)
