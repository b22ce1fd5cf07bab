WITH g AS (
    SELECT year, month, category, COUNT(*) AS transactions,
        COUNT(*) FILTER (WHERE transaction_status = 'Returned') AS returned_transactions,
        CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue,
        CAST(COALESCE(SUM(revenue_ngn) FILTER (WHERE transaction_status = 'Returned'), 0) AS DECIMAL(38, 2)) AS returned_revenue
    FROM mart_sales_performance WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, category
)
SELECT *, CAST(CASE WHEN (revenue) = 0 THEN NULL ELSE sign(returned_revenue) * sign(revenue) * ((20000 * abs(CAST((returned_revenue) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS returned_revenue_percent FROM g
