SELECT 'staging' AS layer, 'stg_transactions' AS name, COUNT(*) AS row_count FROM stg_transactions
UNION ALL
SELECT 'staging' AS layer, 'stg_products' AS name, COUNT(*) AS row_count FROM stg_products
UNION ALL
SELECT 'staging' AS layer, 'stg_distributors' AS name, COUNT(*) AS row_count FROM stg_distributors
UNION ALL
SELECT 'staging' AS layer, 'stg_salespersons' AS name, COUNT(*) AS row_count FROM stg_salespersons
UNION ALL
SELECT 'staging' AS layer, 'stg_targets' AS name, COUNT(*) AS row_count FROM stg_targets
UNION ALL
SELECT 'staging' AS layer, 'stg_date' AS name, COUNT(*) AS row_count FROM stg_date
UNION ALL
SELECT 'mart', 'mart_sales_performance', COUNT(*) FROM mart_sales_performance
UNION ALL
SELECT 'mart', 'mart_distributor_summary', COUNT(*) FROM (SELECT 1 FROM mart_sales_performance GROUP BY distributor_name, region)
