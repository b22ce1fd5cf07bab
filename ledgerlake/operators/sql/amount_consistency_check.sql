WITH e AS (
    SELECT transaction_id, revenue_ngn, quantity, unit_price_ngn, gross_profit_ngn, cogs_ngn,
        CAST(quantity * unit_price_ngn - discount_amount_ngn AS DECIMAL(38, 4)) AS exp_rev,
        CAST(revenue_ngn - cogs_ngn AS DECIMAL(38, 4)) AS exp_profit
    FROM stg_transactions
)
SELECT transaction_id, 'revenue' AS rule, revenue_ngn, exp_rev AS expected_ngn FROM e
WHERE quantity IS NOT NULL AND unit_price_ngn IS NOT NULL AND abs(revenue_ngn - exp_rev) > 0.01
UNION ALL
SELECT transaction_id, 'profit', revenue_ngn, exp_profit FROM e WHERE abs(gross_profit_ngn - exp_profit) > 0.01
UNION ALL
SELECT transaction_id, 'negative', revenue_ngn, CAST(revenue_ngn AS DECIMAL(38, 4)) FROM e WHERE revenue_ngn < 0 OR cogs_ngn < 0
