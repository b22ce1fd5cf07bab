WITH v AS (
    SELECT distributor_id, distributor_name, region, city, outlet_type, onboarding_date, is_active, COUNT(*) AS copies
    FROM distributors WHERE distributor_id IS NOT NULL
    GROUP BY distributor_id, distributor_name, region, city, outlet_type, onboarding_date, is_active
)
SELECT distributor_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
    COALESCE(list_sort(list(DISTINCT trim(region, ' ')) FILTER (WHERE region IS NOT NULL)), []::VARCHAR[]) AS regions
FROM v GROUP BY distributor_id HAVING SUM(copies) >= 2
