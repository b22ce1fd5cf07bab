WITH monthly AS (
    SELECT region, year, month, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS monthly_revenue, year * 12 + month - 1 AS m
    FROM mart_sales_performance WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY region, year, month
)
SELECT a.region, a.year, a.month, a.monthly_revenue, b.monthly_revenue AS previous_month_revenue,
    CAST(CASE WHEN (b.monthly_revenue) = 0 THEN NULL ELSE sign(a.monthly_revenue - b.monthly_revenue) * sign(b.monthly_revenue) * ((20000 * abs(CAST((a.monthly_revenue - b.monthly_revenue) * 100 AS HUGEINT)) + abs(CAST((b.monthly_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((b.monthly_revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS revenue_growth_percent
FROM monthly a LEFT JOIN monthly b ON a.region IS NOT DISTINCT FROM b.region AND b.m = a.m - 1
