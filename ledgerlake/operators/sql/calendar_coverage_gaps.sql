SELECT transaction_date, COUNT(*) AS transactions, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue
FROM stg_transactions t WHERE NOT EXISTS (SELECT 1 FROM stg_date c WHERE c.date = t.transaction_date)
GROUP BY transaction_date
