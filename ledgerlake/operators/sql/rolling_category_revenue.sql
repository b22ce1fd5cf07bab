WITH monthly AS (
    SELECT year, month, category, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS monthly_revenue
    FROM mart_sales_performance GROUP BY year, month, category
), framed AS (
    SELECT *,
        SUM(monthly_revenue) OVER w AS s, COUNT(monthly_revenue) OVER w AS n
    FROM monthly
    WINDOW w AS (PARTITION BY category ORDER BY year ASC NULLS LAST, month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year, month, category, monthly_revenue, CAST(CASE WHEN (n) = 0 THEN NULL ELSE sign(s) * sign(n) * ((200 * abs(CAST((s) * 100 AS HUGEINT)) + abs(CAST((n) * 100 AS HUGEINT))) // (2 * abs(CAST((n) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS rolling_3_month_revenue
FROM framed ORDER BY category ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST
