SELECT discount_pct, COUNT(*) AS transactions, CAST(SUM(quantity) AS BIGINT) AS quantity,
    CAST(SUM(revenue_ngn) AS DECIMAL(38, 2)) AS revenue, CAST(SUM(discount_amount_ngn) AS DECIMAL(38, 2)) AS discount_amount,
    CAST(SUM(gross_profit_ngn) AS DECIMAL(38, 2)) AS gross_profit
FROM stg_transactions GROUP BY discount_pct
