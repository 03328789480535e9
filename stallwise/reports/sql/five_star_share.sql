SELECT avg(CASE WHEN review_score = 5 THEN 100 ELSE 0 END) AS five_star_pct
FROM clean_reviews
