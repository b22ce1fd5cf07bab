SELECT s.salesperson_name,
    CAST(CASE WHEN (COUNT(t.achievement_pct)) = 0 THEN NULL ELSE sign(SUM(t.achievement_pct)) * sign(COUNT(t.achievement_pct)) * ((200 * abs(CAST((SUM(t.achievement_pct)) * 100 AS HUGEINT)) + abs(CAST((COUNT(t.achievement_pct)) * 100 AS HUGEINT))) // (2 * abs(CAST((COUNT(t.achievement_pct)) * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(38, 2)) AS average_target_achievement_percent
FROM stg_targets t JOIN stg_salespersons s ON t.salesperson_id = s.salesperson_id
GROUP BY s.salesperson_name
ORDER BY average_target_achievement_percent DESC NULLS FIRST, salesperson_name ASC NULLS LAST
