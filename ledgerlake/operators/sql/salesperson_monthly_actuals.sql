SELECT salesperson_id, CAST(year(transaction_date) AS INTEGER) AS year,
    CAST(month(transaction_date) AS INTEGER) AS month, COUNT(*) AS transactions, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
FROM stg_transactions WHERE salesperson_id IS NOT NULL GROUP BY 1, 2, 3
