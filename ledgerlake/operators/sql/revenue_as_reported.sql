-- Judged anew at every month end, over all deliveries known by then.
WITH month_ends AS (
    SELECT CAST(last_day(d) AS DATE) AS known_on FROM range(DATE '2024-01-01', DATE '2026-02-02', INTERVAL 1 MONTH) AS months(d)
),
known AS (
    SELECT
        known_on, transaction_date, revenue_ngn,
        ROW_NUMBER() OVER (
            PARTITION BY known_on, transaction_id
            ORDER BY loaded_at DESC, load_id DESC, transaction_date DESC NULLS LAST, product_id DESC NULLS LAST,
                distributor_id DESC NULLS LAST, salesperson_id DESC NULLS LAST, quantity DESC NULLS LAST,
                unit_price_ngn DESC NULLS LAST, discount_pct DESC NULLS LAST, discount_amount_ngn DESC NULLS LAST,
                revenue_ngn DESC NULLS LAST
        ) AS place
    FROM month_ends
    JOIN transaction_deliveries ON loaded_at < known_on + INTERVAL 1 DAY
    WHERE transaction_id IS NOT NULL
)
SELECT
    known_on, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
    COUNT(*) AS transactions, CAST(SUM(COALESCE(TRY_CAST(revenue_ngn AS DECIMAL(18, 2)), 0)) AS DECIMAL(38, 2)) AS revenue
FROM known
WHERE place = 1
GROUP BY ALL
