SELECT distributor_name, region, COUNT(transaction_id) AS total_transactions,
    CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS total_revenue, CAST(SUM(gross_profit_ngn) AS DECIMAL(38, 2)) AS total_profit,
    CAST(AVG(revenue_ngn) AS DOUBLE) AS average_revenue
FROM mart_sales_performance GROUP BY distributor_name, region
