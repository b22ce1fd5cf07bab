-- Whole numbers throughout: prices in hundredths, then multiples of them that keep medians and factors whole.
WITH sold AS (
    SELECT
        *, CAST(revenue_ngn * 100 AS HUGEINT) AS r,
        sign(revenue_ngn)::HUGEINT * ((2 * abs(CAST(revenue_ngn * 100 AS HUGEINT)) + quantity) // (2 * quantity)) AS price
    FROM stg_transactions
    WHERE quantity > 0 AND revenue_ngn <> 0 AND product_id IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
),
usual AS (
    SELECT product_id, CAST(2 * median(price::DOUBLE) AS HUGEINT) * 2000 AS usual FROM sold GROUP BY product_id
),
spreads AS (
    SELECT product_id, usual, greatest(CAST(2 * median((abs(4000 * price - usual) / 2000)::DOUBLE) AS HUGEINT) * 1000, usual // 100) AS spread
    FROM sold JOIN usual USING (product_id)
    WHERE usual > 0
    GROUP BY product_id, usual
),
judged AS (
    SELECT *, abs(400 * price - usual) AS a, abs(40000 * price - usual) AS b, abs(-4000 * price - usual) AS c
    FROM sold JOIN spreads USING (product_id)
    WHERE abs(4000 * price - usual) > 10 * spread
)
SELECT
    transaction_id, product_id, revenue_ngn,
    CAST(CASE WHEN a <= b AND a <= c THEN 10 WHEN b <= c THEN 0.1 ELSE -1 END AS DECIMAL(3, 1)) AS factor,
    CAST(CASE
        WHEN a <= b AND a <= c THEN sign(r)::HUGEINT * ((abs(r) + 5) // 10) * 0.01
        WHEN b <= c THEN revenue_ngn * 10
        ELSE -revenue_ngn
    END AS DECIMAL(38, 2)) AS likely_revenue
FROM judged
WHERE least(a, b, c) <= 10 * spread
