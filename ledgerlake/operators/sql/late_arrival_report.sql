WITH ranked AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date, row_number() OVER (
        PARTITION BY transaction_id ORDER BY CAST(loaded_at AS DATE), load_id, loaded_at, transaction_date NULLS FIRST,
            product_id NULLS FIRST, distributor_id NULLS FIRST, salesperson_id NULLS FIRST, quantity NULLS FIRST,
            unit_price_ngn NULLS FIRST, discount_pct NULLS FIRST, discount_amount_ngn NULLS FIRST, revenue_ngn NULLS FIRST
    ) AS place
    FROM transaction_deliveries WHERE transaction_id IS NOT NULL
), firsts AS (
    SELECT load_id, load_date, CAST(transaction_date AS DATE) AS day,
        COALESCE(TRY_CAST(revenue_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS amount
    FROM ranked WHERE place = 1 AND transaction_date IS NOT NULL
), late AS (
    SELECT load_id, load_date, date_trunc('month', day) AS m, COUNT(*) AS transactions, SUM(amount) AS revenue
    FROM firsts WHERE load_date - day > 14 GROUP BY ALL
)
SELECT load_id, load_date, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, transactions,
    CAST(revenue AS DECIMAL(38, 2)) AS revenue, last_day(m) < load_date AS month_closed,
    CAST(COALESCE((
        SELECT SUM(f.amount) FROM firsts f
        WHERE date_trunc('month', f.day) = late.m AND (f.load_date, f.load_id) < (late.load_date, late.load_id)
    ), 0) AS DECIMAL(38, 2)) AS revenue_before
FROM late
