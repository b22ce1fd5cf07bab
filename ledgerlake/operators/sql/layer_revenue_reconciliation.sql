WITH layers AS (
    SELECT 'raw' AS layer, transaction_id, transaction_date, COALESCE(TRY_CAST(revenue_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS amount
    FROM transactions
    UNION ALL SELECT 'staged', transaction_id, transaction_date, revenue_ngn FROM stg_transactions
    UNION ALL SELECT 'mart', transaction_id, transaction_date, revenue_ngn FROM mart_sales_performance
), sums AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
        COUNT(*) FILTER (layer = 'raw') AS raw_rows,
        CAST(COALESCE(SUM(amount) FILTER (layer = 'raw'), 0) AS DECIMAL(38, 2)) AS raw_revenue,
        CAST(COALESCE(SUM(amount) FILTER (layer = 'raw' AND transaction_id IS NULL), 0) AS DECIMAL(38, 2)) AS dropped_revenue,
        COUNT(*) FILTER (layer = 'staged') AS staged_rows,
        CAST(COALESCE(SUM(amount) FILTER (layer = 'staged'), 0) AS DECIMAL(38, 2)) AS staged_revenue,
        COUNT(*) FILTER (layer = 'mart') AS mart_rows,
        CAST(COALESCE(SUM(amount) FILTER (layer = 'mart'), 0) AS DECIMAL(38, 2)) AS mart_revenue
    FROM layers GROUP BY 1, 2
)
SELECT *, CAST(mart_revenue - staged_revenue AS DECIMAL(38, 2)) AS added_revenue FROM sums
