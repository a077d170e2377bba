SELECT request_id, request.asin, count(overall) AS review_count, avg(overall) AS avg_note,
       max(unixReviewTime) AS latest_note, min(unixReviewTime) AS oldest_note
FROM lookup_requests AS request
LEFT JOIN (SELECT * FROM game_reviews WHERE isfinite(overall)) AS review
  ON review.asin = request.asin
 AND unixReviewTime < CAST(floor(epoch_us(as_of) / 1000000) AS BIGINT)
GROUP BY request_id, request.asin
