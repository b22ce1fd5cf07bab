WITH monthly AS (
    SELECT region, month, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS monthly_revenue
    FROM mart_sales_performance WHERE year = 2025 AND quarter = 3 GROUP BY region, month
), growth AS (
    SELECT region, month, monthly_revenue,
        LAG(monthly_revenue) OVER (PARTITION BY region ORDER BY month ASC NULLS LAST) AS previous_month_revenue
    FROM monthly
)
SELECT region, month, monthly_revenue, previous_month_revenue,
    CAST(CASE WHEN (previous_month_revenue) = 0 THEN NULL ELSE sign(monthly_revenue - previous_month_revenue) * sign(previous_month_revenue) * ((20000 * abs(CAST((monthly_revenue - previous_month_revenue) * 100 AS HUGEINT)) + abs(CAST((previous_month_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((previous_month_revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS revenue_growth_percent
FROM growth WHERE previous_month_revenue IS NOT NULL AND previous_month_revenue <> 0
ORDER BY revenue_growth_percent DESC NULLS LAST, region ASC NULLS LAST, month ASC LIMIT 1
