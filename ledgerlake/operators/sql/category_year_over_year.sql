WITH g AS (
    SELECT category,
        CAST(COALESCE(SUM(revenue_ngn) FILTER (WHERE year = 2024), 0) AS DECIMAL(38, 2)) AS revenue_base,
        CAST(COALESCE(SUM(revenue_ngn) FILTER (WHERE year = 2025), 0) AS DECIMAL(38, 2)) AS revenue_current
    FROM mart_sales_performance WHERE year IN (2024, 2025) GROUP BY category
)
SELECT *, CAST(CASE WHEN (revenue_base) = 0 THEN NULL ELSE sign(revenue_current - revenue_base) * sign(revenue_base) * ((20000 * abs(CAST((revenue_current - revenue_base) * 100 AS HUGEINT)) + abs(CAST((revenue_base) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue_base) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS growth_percent FROM g
