WITH p AS (
    SELECT product_id, MIN(product_name) AS product_name FROM stg_products WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING COUNT(*) = COUNT(*) FILTER (WHERE is_active = false)
)
SELECT t.product_id, p.product_name, COUNT(*) AS transactions, CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue,
    MIN(t.transaction_date) AS first_sale, MAX(t.transaction_date) AS last_sale
FROM stg_transactions t JOIN p ON t.product_id = p.product_id GROUP BY t.product_id, p.product_name
