SELECT min(event) AS event, (CASE WHEN count(staff_morale) <> 0 THEN (CASE WHEN (sum(staff_morale) < 0) <> (count(staff_morale) < 0) THEN -((2 * abs(sum(staff_morale)) * 1 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) ELSE ((2 * abs(sum(staff_morale)) * 1 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) END) END)::BIGINT AS avg_morale,
       min(staff_morale) AS min_morale, max(staff_morale) AS max_morale
FROM services_weekly GROUP BY lower(strip_accents(event)) ORDER BY avg(staff_morale) ASC NULLS FIRST
