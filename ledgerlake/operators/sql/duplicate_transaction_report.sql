WITH v AS (
    SELECT transaction_id, COUNT(*) AS copies FROM transactions WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id, transaction_date, product_id, distributor_id, salesperson_id, quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn, cogs_ngn, gross_profit_ngn, payment_method, delivery_status, transaction_status, notes
)
SELECT transaction_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_versions, COUNT(*) = 1 AS exact_copies_only
FROM v GROUP BY transaction_id HAVING SUM(copies) >= 2
