-- Staging models as common table expressions: trims strip U+0020 only,
-- money is an exact decimal at two places, and an empty cell (NaN included) is 0 where it is filled.
stg_transactions AS (
    SELECT
        transaction_id,
        CAST(transaction_date AS DATE) AS transaction_date,
        product_id,
        COALESCE(distributor_id, 'UNKNOWN') AS distributor_id,
        salesperson_id,
        quantity,
        TRY_CAST(unit_price_ngn AS DECIMAL(18, 2)) AS unit_price_ngn,
        COALESCE(TRY_CAST(discount_pct AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS discount_pct,
        COALESCE(TRY_CAST(discount_amount_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS discount_amount_ngn,
        COALESCE(TRY_CAST(revenue_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue_ngn,
        COALESCE(TRY_CAST(cogs_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS cogs_ngn,
        COALESCE(TRY_CAST(gross_profit_ngn AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS gross_profit_ngn,
        trim(payment_method, ' ') AS payment_method,
        trim(delivery_status, ' ') AS delivery_status,
        trim(transaction_status, ' ') AS transaction_status,
        notes
    FROM transactions
    WHERE transaction_id IS NOT NULL
),
stg_products AS (
    SELECT
        product_id,
        trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category,
        TRY_CAST(unit_price_ngn AS DECIMAL(18, 2)) AS unit_price_ngn,
        TRY_CAST(unit_cost_ngn AS DECIMAL(18, 2)) AS unit_cost_ngn,
        pack_size,
        is_active
    FROM products
),
stg_distributors AS (
    SELECT
        distributor_id,
        trim(distributor_name, ' ') AS distributor_name,
        trim(region, ' ') AS region,
        trim(city, ' ') AS city,
        trim(outlet_type, ' ') AS outlet_type,
        CAST(onboarding_date AS DATE) AS onboarding_date,
        is_active
    FROM distributors
    UNION ALL
    SELECT 'UNKNOWN', 'Unknown Distributor', 'Unknown', NULL, NULL, NULL::DATE, false
),
stg_salespersons AS (
    SELECT
        salesperson_id,
        trim(salesperson_name, ' ') AS salesperson_name,
        trim(region, ' ') AS region,
        trim(team, ' ') AS team,
        CAST(hire_date AS DATE) AS hire_date,
        TRY_CAST(monthly_target_ngn AS DECIMAL(18, 2)) AS monthly_target_ngn
    FROM salespersons
),
stg_targets_base AS (
    SELECT
        record_id,
        salesperson_id,
        target_year AS year,
        target_month AS month,
        trim(region, ' ') AS region,
        TRY_CAST(target_revenue_ngn AS DECIMAL(18, 2)) AS target_revenue_ngn,
        TRY_CAST(actual_revenue_ngn AS DECIMAL(18, 2)) AS actual_revenue_ngn
    FROM monthly_targets
),
stg_targets AS (
    SELECT
        *,
        CAST(CASE
            WHEN target_revenue_ngn = 0 THEN 0
            ELSE sign(actual_revenue_ngn) * sign(target_revenue_ngn)
                * ((20000 * abs(CAST(actual_revenue_ngn * 100 AS HUGEINT)) + abs(CAST(target_revenue_ngn * 100 AS HUGEINT)))
                   // (2 * abs(CAST(target_revenue_ngn * 100 AS HUGEINT)))) * 0.01
        END AS DECIMAL(18, 2)) AS achievement_pct
    FROM stg_targets_base
),
stg_date AS (
    SELECT
        CAST(calendar_date AS DATE) AS date,
        calendar_year AS year,
        calendar_quarter AS quarter,
        calendar_month AS month,
        trim(month_name, ' ') AS month_name,
        iso_week AS week,
        trim(day_of_week, ' ') AS day_of_week,
        is_weekend,
        is_month_end
    FROM date_table
),
mart_sales_performance AS (
    SELECT
        t.transaction_id, t.transaction_date, c.year, c.quarter, c.month, c.month_name,
        p.product_name, p.category, d.distributor_name, d.region,
        s.salesperson_name, s.salesperson_id, s.team,
        t.quantity, t.unit_price_ngn, t.discount_amount_ngn, t.revenue_ngn, t.cogs_ngn, t.gross_profit_ngn,
        t.payment_method, t.delivery_status, t.transaction_status
    FROM stg_transactions t
    LEFT JOIN stg_products p ON t.product_id = p.product_id
    LEFT JOIN stg_distributors d ON t.distributor_id = d.distributor_id
    LEFT JOIN stg_salespersons s ON t.salesperson_id = s.salesperson_id
    LEFT JOIN stg_date c ON t.transaction_date = c.date
)
