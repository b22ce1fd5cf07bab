WITH items AS (
    SELECT DISTINCT distributor_id, transaction_date, product_id
    FROM stg_transactions
    WHERE distributor_id <> 'UNKNOWN' AND transaction_date IS NOT NULL AND product_id IS NOT NULL
),
held AS (SELECT product_id, COUNT(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets_both
    FROM items a
    JOIN items b ON a.distributor_id = b.distributor_id AND a.transaction_date = b.transaction_date AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT
    product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
    baskets_both::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT distributor_id, transaction_date FROM items))
        / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs
JOIN held a ON a.product_id = product_a
JOIN held b ON b.product_id = product_b
