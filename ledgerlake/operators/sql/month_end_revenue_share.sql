WITH g AS (
    SELECT c.year, c.month, CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue,
        CAST(COALESCE(SUM(t.revenue_ngn) FILTER (WHERE c.is_month_end), 0) AS DECIMAL(38, 2)) AS month_end_revenue
    FROM stg_transactions t JOIN stg_date c ON c.date = t.transaction_date GROUP BY c.year, c.month
)
SELECT *, CAST(CASE WHEN (revenue) = 0 THEN NULL ELSE sign(month_end_revenue) * sign(revenue) * ((20000 * abs(CAST((month_end_revenue) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS month_end_share_percent FROM g
