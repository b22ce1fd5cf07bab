WITH a AS (
    SELECT DISTINCT distributor_id, year(transaction_date) * 12 + month(transaction_date) - 1 AS m
    FROM stg_transactions WHERE transaction_date IS NOT NULL
), f AS (
    SELECT a.m, COUNT(*) AS active_distributors, COUNT(p.distributor_id) AS retained_distributors
    FROM a LEFT JOIN a p ON p.distributor_id = a.distributor_id AND p.m = a.m - 1 GROUP BY a.m
)
SELECT CAST(floor(f.m / 12) AS INTEGER) AS year, CAST(f.m % 12 + 1 AS INTEGER) AS month,
    f.active_distributors, f.retained_distributors, CAST(COALESCE(b.active_distributors, 0) AS BIGINT) AS previous_active,
    CAST(CASE WHEN (COALESCE(b.active_distributors, 0)) = 0 THEN NULL ELSE sign(f.retained_distributors) * sign(COALESCE(b.active_distributors, 0)) * ((20000 * abs(CAST((f.retained_distributors) * 100 AS HUGEINT)) + abs(CAST((COALESCE(b.active_distributors, 0)) * 100 AS HUGEINT))) // (2 * abs(CAST((COALESCE(b.active_distributors, 0)) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS retention_percent
FROM f LEFT JOIN f b ON b.m = f.m - 1
