WITH g AS (
    SELECT year, month, payment_method, COUNT(*) AS transactions, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM mart_sales_performance WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, payment_method
)
SELECT *, CAST(CASE WHEN (SUM(revenue) OVER (PARTITION BY year, month)) = 0 THEN NULL ELSE sign(revenue) * sign(SUM(revenue) OVER (PARTITION BY year, month)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((SUM(revenue) OVER (PARTITION BY year, month)) * 100 AS HUGEINT))) // (2 * abs(CAST((SUM(revenue) OVER (PARTITION BY year, month)) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS share_percent FROM g
