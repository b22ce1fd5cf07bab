WITH sums AS (
    SELECT region, year * 12 + month - 1 AS period, product_name,
        CAST(SUM(revenue_ngn) * 100 AS HUGEINT) AS r, COALESCE(SUM(quantity), 0)::HUGEINT AS q
    FROM mart_sales_performance
    WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT DISTINCT region, period FROM sums),
products AS (
    SELECT m.region, m.period, COALESCE(n.r, 0) AS r1, COALESCE(n.q, 0) AS q1, COALESCE(o.r, 0) AS r0, COALESCE(o.q, 0) AS q0
    FROM months m
    JOIN months earlier ON earlier.region IS NOT DISTINCT FROM m.region AND earlier.period = m.period - 1
    JOIN (SELECT DISTINCT region, product_name FROM sums) p ON p.region IS NOT DISTINCT FROM m.region
    LEFT JOIN sums n ON n.region IS NOT DISTINCT FROM m.region AND n.period = m.period AND n.product_name IS NOT DISTINCT FROM p.product_name
    LEFT JOIN sums o ON o.region IS NOT DISTINCT FROM m.region AND o.period = m.period - 1 AND o.product_name IS NOT DISTINCT FROM p.product_name
),
effects AS (
    SELECT
        region, period, SUM(r1 - r0) AS revenue_change,
        COALESCE(SUM(r1 - r0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS range_effect,
        COALESCE(SUM(sign(r1 * q0 - r0 * q1)::HUGEINT * ((2 * abs(r1 * q0 - r0 * q1) + q0) // NULLIF(2 * q0, 0))) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
        SUM(r0) FILTER (q0 > 0 AND q1 > 0) AS r0, SUM(q0) FILTER (q0 > 0 AND q1 > 0) AS q0, SUM(q1) FILTER (q0 > 0 AND q1 > 0) AS q1
    FROM products
    GROUP BY region, period
),
volumes AS (
    SELECT *, COALESCE(sign(r0 * (q1 - q0))::HUGEINT * ((2 * abs(r0 * (q1 - q0)) + q0) // NULLIF(2 * q0, 0)), 0) AS volume_effect FROM effects
)
SELECT
    region, period // 12 AS year, period % 12 + 1 AS month,
    CAST(revenue_change * 0.01 AS DECIMAL(38, 2)) AS revenue_change,
    CAST(price_effect * 0.01 AS DECIMAL(38, 2)) AS price_effect,
    CAST(volume_effect * 0.01 AS DECIMAL(38, 2)) AS volume_effect,
    CAST((revenue_change - price_effect - volume_effect - range_effect) * 0.01 AS DECIMAL(38, 2)) AS mix_effect,
    CAST(range_effect * 0.01 AS DECIMAL(38, 2)) AS range_effect
FROM volumes
