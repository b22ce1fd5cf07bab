SELECT product_name, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS total_revenue
FROM mart_sales_performance WHERE year = 2025 GROUP BY product_name
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 5
