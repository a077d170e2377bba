SELECT * EXCLUDE (_id, summary, verified, reviewText, reviewTime)
FROM game_reviews
WHERE unixReviewTime < 1704067200
