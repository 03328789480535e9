WITH categories AS (
    SELECT product_category_name AS category, sum(review_score) / count(review_score) AS avg_review_score
    FROM delivered_sales
    JOIN clean_products USING (product_id)
    JOIN clean_reviews USING (order_id)
    GROUP BY category
),
lowest AS (
    SELECT *, CAST(row_number() OVER (ORDER BY avg_review_score NULLS LAST, category) AS INTEGER) AS score_rank
    FROM categories
    QUALIFY score_rank <= 10
)
SELECT *, avg(avg_review_score) OVER () AS bottom_k_mean
FROM lowest
