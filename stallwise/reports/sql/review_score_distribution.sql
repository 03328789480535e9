SELECT review_score, count(*) AS review_count, 100 * count(*) / (SELECT count(*) FROM clean_reviews) AS percentage
FROM clean_reviews
WHERE review_score IS NOT NULL
GROUP BY review_score
