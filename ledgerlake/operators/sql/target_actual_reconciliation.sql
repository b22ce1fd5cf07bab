WITH a AS (
    SELECT salesperson_id, year(transaction_date) AS year, month(transaction_date) AS month,
        CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
    FROM stg_transactions WHERE salesperson_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT t.record_id, t.salesperson_id, t.year, t.month, t.target_revenue_ngn, t.actual_revenue_ngn,
    CAST(COALESCE(a.revenue, 0) AS DECIMAL(38, 2)) AS transaction_revenue_ngn,
    CAST(t.actual_revenue_ngn - COALESCE(a.revenue, 0) AS DECIMAL(38, 2)) AS difference_ngn
FROM stg_targets t LEFT JOIN a ON t.salesperson_id = a.salesperson_id AND t.year = a.year AND t.month = a.month
