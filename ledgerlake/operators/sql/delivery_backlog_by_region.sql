SELECT region, delivery_status, COUNT(*) AS transactions,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue,
    MIN(transaction_date) AS oldest_date
FROM mart_sales_performance
WHERE delivery_status IS DISTINCT FROM 'Delivered' AND transaction_status IS DISTINCT FROM 'Cancelled'
GROUP BY region, delivery_status
