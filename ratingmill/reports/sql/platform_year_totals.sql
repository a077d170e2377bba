WITH rated AS (
    SELECT *, DATE '1970-01-01' + CAST(unixReviewTime // 86400 AS INTEGER) AS review_day
    FROM game_reviews
    WHERE asin IS NOT NULL AND isfinite(overall) AND unixReviewTime BETWEEN 0 AND 1704067199
)
SELECT grain,
       CASE WHEN grain LIKE 'platform%' THEN coalesce(style.platform, '(unknown)')
            ELSE '(all)' END AS platform,
       CASE WHEN grain LIKE '%year' THEN CAST(year(review_day) AS VARCHAR)
            ELSE '(all)' END AS review_year,
       count(*) AS review_count, count(DISTINCT asin) AS product_count, avg(overall) AS avg_note,
       avg(overall) FILTER (verified) AS verified_avg
FROM rated, (VALUES ('platform_year'), ('platform'), ('year'), ('total')) AS grains(grain)
GROUP BY ALL
