SELECT t.*,
    CASE
        WHEN t.transaction_id IS NULL THEN 'missing_id'
        WHEN NOT EXISTS (SELECT 1 FROM stg_date c WHERE c.date = CAST(t.transaction_date AS DATE)) THEN 'outside_calendar'
        WHEN t.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = t.product_id) THEN 'unknown_product'
        WHEN t.distributor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_distributors d WHERE d.distributor_id = t.distributor_id) THEN 'unknown_distributor'
        WHEN t.salesperson_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_salespersons s WHERE s.salesperson_id = t.salesperson_id) THEN 'unknown_salesperson'
        WHEN t.revenue_ngn IS NULL THEN 'missing_amounts'
    END AS reason
FROM transactions t
WHERE t.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stg_date c WHERE c.date = CAST(t.transaction_date AS DATE))
   OR t.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = t.product_id)
   OR (t.distributor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_distributors d WHERE d.distributor_id = t.distributor_id))
   OR t.salesperson_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_salespersons s WHERE s.salesperson_id = t.salesperson_id)
   OR t.revenue_ngn IS NULL
