SELECT 'raw' AS layer, 'transactions' AS name, COUNT(*) AS row_count FROM transactions
UNION ALL
SELECT 'raw' AS layer, 'products' AS name, COUNT(*) AS row_count FROM products
UNION ALL
SELECT 'raw' AS layer, 'distributors' AS name, COUNT(*) AS row_count FROM distributors
UNION ALL
SELECT 'raw' AS layer, 'salespersons' AS name, COUNT(*) AS row_count FROM salespersons
UNION ALL
SELECT 'raw' AS layer, 'monthly_targets' AS name, COUNT(*) AS row_count FROM monthly_targets
UNION ALL
SELECT 'raw' AS layer, 'date_table' AS name, COUNT(*) AS row_count FROM date_table
UNION ALL
SELECT 'staging', 'stg_transactions', COUNT(*) FROM stg_transactions
UNION ALL
SELECT 'staging', 'stg_products', COUNT(*) FROM stg_products
UNION ALL
SELECT 'staging', 'stg_distributors', COUNT(*) FROM stg_distributors
UNION ALL
SELECT 'staging', 'stg_salespersons', COUNT(*) FROM stg_salespersons
UNION ALL
SELECT 'staging', 'stg_targets', COUNT(*) FROM stg_targets
UNION ALL
SELECT 'staging', 'stg_date', COUNT(*) FROM stg_date
UNION ALL
SELECT 'mart', 'mart_sales_performance', COUNT(*) FROM mart_sales_performance
UNION ALL
SELECT 'mart', 'mart_distributor_summary', COUNT(*) FROM (SELECT 1 FROM mart_sales_performance GROUP BY distributor_name, region)
