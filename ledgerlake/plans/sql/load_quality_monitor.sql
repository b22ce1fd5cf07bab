WITH loads AS (
    SELECT load_id, CAST(MIN(loaded_at) AS DATE) AS load_date, row_number() OVER (ORDER BY MIN(loaded_at), load_id) AS turn
    FROM transaction_deliveries
    GROUP BY load_id
),
first_seen AS (
    SELECT transaction_id, MIN(turn) AS first_turn FROM transaction_deliveries JOIN loads USING (load_id) GROUP BY transaction_id
),
counted AS (
    SELECT
        load_id, load_date, turn, COUNT(*) AS n,
        COUNT(*) FILTER (first_turn < turn) AS resent,
        COUNT(*) FILTER (distributor_id IS NULL) AS no_distributor,
        COUNT(*) FILTER (revenue_ngn IS NULL OR isnan(revenue_ngn)) AS no_revenue,
        COUNT(*) FILTER (
            product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
            OR distributor_id NOT IN (SELECT distributor_id FROM distributors WHERE distributor_id IS NOT NULL)
            OR salesperson_id NOT IN (SELECT salesperson_id FROM salespersons WHERE salesperson_id IS NOT NULL)
        ) AS unmatched
    FROM transaction_deliveries
    JOIN loads USING (load_id)
    LEFT JOIN first_seen USING (transaction_id)
    GROUP BY load_id, load_date, turn
),
-- In hundredths, as whole numbers, so that medians are exact.
figures AS (
    SELECT load_id, load_date, turn, 'rows' AS metric, 100 * n AS value FROM counted
    UNION ALL
    SELECT load_id, load_date, turn, metric, (20000 * found + n) // (2 * n)
    FROM (UNPIVOT counted ON resent, no_distributor, no_revenue, unmatched INTO NAME metric VALUE found)
),
medians AS (
    SELECT f.metric, f.turn, median(e.value) AS usual
    FROM figures f JOIN figures e ON e.metric = f.metric AND e.turn BETWEEN f.turn - 12 AND f.turn - 1
    GROUP BY f.metric, f.turn
    HAVING COUNT(*) = 12
),
spreads AS (
    SELECT m.metric, m.turn, m.usual, greatest(median(abs(e.value - m.usual)), 100) AS spread
    FROM medians m JOIN figures e ON e.metric = m.metric AND e.turn BETWEEN m.turn - 12 AND m.turn - 1
    GROUP BY m.metric, m.turn, m.usual
)
SELECT
    load_id, load_date, metric, CAST(value * 0.01 AS DECIMAL(38, 2)) AS value, CAST(usual / 100 AS DECIMAL(38, 4)) AS usual,
    CAST(spread / 100 AS DECIMAL(38, 4)) AS spread, abs(value - usual) > 8 * spread AS alert
FROM figures LEFT JOIN spreads USING (metric, turn)
