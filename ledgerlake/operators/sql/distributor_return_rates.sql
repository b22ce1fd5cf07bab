SELECT distributor_name, COUNT(*) AS total_transactions,
    COUNT(*) FILTER (WHERE transaction_status = 'Returned') AS returned_transactions,
    CAST(CASE WHEN (COUNT(*)) = 0 THEN NULL ELSE sign(COUNT(*) FILTER (WHERE transaction_status = 'Returned')) * sign(COUNT(*)) * ((20000 * abs(CAST((COUNT(*) FILTER (WHERE transaction_status = 'Returned')) * 100 AS HUGEINT)) + abs(CAST((COUNT(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((COUNT(*)) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS return_rate_percent
FROM mart_sales_performance GROUP BY distributor_name
