WITH c AS (
    SELECT distributor_id, year(MIN(onboarding_date)) AS cohort_year
    FROM stg_distributors WHERE onboarding_date IS NOT NULL AND distributor_id IS NOT NULL GROUP BY distributor_id
)
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(year(t.transaction_date) AS INTEGER) AS sales_year,
    COUNT(DISTINCT t.distributor_id) AS distributors, COUNT(*) AS transactions, CAST(SUM(t.revenue_ngn) AS DECIMAL(38, 2)) AS revenue
FROM stg_transactions t JOIN c ON t.distributor_id = c.distributor_id
GROUP BY 1, 2
