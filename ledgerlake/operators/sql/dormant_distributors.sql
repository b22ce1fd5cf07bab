WITH a AS (
    SELECT DISTINCT distributor_id FROM stg_distributors WHERE is_active = true AND distributor_id <> 'UNKNOWN'
), s AS (
    SELECT distributor_id, MAX(transaction_date) AS last_sale, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS lifetime_revenue
    FROM stg_transactions WHERE transaction_date <= DATE '2025-12-31' GROUP BY distributor_id
)
SELECT s.distributor_id, s.last_sale, CAST(DATE '2025-12-31' - s.last_sale AS INTEGER) AS days_since, s.lifetime_revenue
FROM s JOIN a ON s.distributor_id = a.distributor_id WHERE DATE '2025-12-31' - s.last_sale > 90
