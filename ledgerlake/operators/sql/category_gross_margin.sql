WITH g AS (
    SELECT year, category, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue, CAST(SUM(cogs_ngn) AS DECIMAL(38, 2)) AS cogs,
        CAST(SUM(gross_profit_ngn) AS DECIMAL(38, 2)) AS gross_profit
    FROM mart_sales_performance GROUP BY year, category
)
SELECT *, CAST(CASE WHEN (revenue) = 0 THEN NULL ELSE sign(gross_profit) * sign(revenue) * ((20000 * abs(CAST((gross_profit) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS margin_percent FROM g
