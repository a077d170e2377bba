SELECT min(_id) AS _id, asin, overall, unixReviewTime, count(*) AS copies
FROM game_reviews
GROUP BY asin, overall, unixReviewTime, reviewTime, verified, summary, reviewText, reviewerID,
         reviewerName, vote, style, image
