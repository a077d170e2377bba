SELECT _id, asin, overall, unixReviewTime,
       CASE WHEN unixReviewTime < 1677542400 THEN 'older' ELSE 'recent' END AS side
FROM game_reviews
WHERE unixReviewTime < 1693495800
