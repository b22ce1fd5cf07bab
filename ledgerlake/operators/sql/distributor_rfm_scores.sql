WITH b AS (
    SELECT distributor_id, CAST(DATE '2025-12-31' - MAX(transaction_date) AS INTEGER) AS recency_days,
        COUNT(*) AS frequency, CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS monetary
    FROM stg_transactions WHERE transaction_date <= DATE '2025-12-31' GROUP BY distributor_id
)
SELECT *,
    CAST(NTILE(5) OVER (ORDER BY recency_days DESC NULLS LAST, distributor_id ASC NULLS LAST) AS INTEGER) AS r_score,
    CAST(NTILE(5) OVER (ORDER BY frequency ASC NULLS FIRST, distributor_id ASC NULLS LAST) AS INTEGER) AS f_score,
    CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, distributor_id ASC NULLS LAST) AS INTEGER) AS m_score
FROM b
