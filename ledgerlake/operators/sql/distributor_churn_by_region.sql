WITH regions AS (
    SELECT distributor_id, MIN(region) AS region FROM stg_distributors WHERE distributor_id <> 'UNKNOWN' GROUP BY distributor_id
), lines AS (
    SELECT *, date_trunc('month', transaction_date) AS m FROM stg_transactions JOIN regions USING (distributor_id)
    WHERE transaction_date <= DATE '2025-12-31'
), last_months AS (
    SELECT distributor_id, MAX(m) AS last_month FROM lines GROUP BY distributor_id
), flagged AS (
    SELECT *, m = last_month AND m < DATE '2025-12-01' AS churns FROM lines JOIN last_months USING (distributor_id)
), grouped AS (
    SELECT region, m, COUNT(DISTINCT distributor_id) AS sellers, COUNT(DISTINCT distributor_id) FILTER (churns) AS churned,
        COALESCE(SUM(revenue_ngn) FILTER (churns), 0) AS lost
    FROM flagged GROUP BY region, m
)
SELECT region, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, sellers, churned,
    CAST(((20000 * churned + sellers) // (2 * sellers)) * 0.01 AS DECIMAL(38, 2)) AS churn_percent,
    CAST(lost AS DECIMAL(38, 2)) AS lost_revenue
FROM grouped
