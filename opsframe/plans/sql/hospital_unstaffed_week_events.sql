WITH w AS (SELECT week, count(CASE WHEN present = 1 THEN 1 END) AS presences, count(CASE WHEN present = 0 THEN 1 END) AS absences,
       count(*) AS shifts, (CASE WHEN count(*) <> 0 THEN (CASE WHEN (count(CASE WHEN present = 0 THEN 1 END) < 0) <> (count(*) < 0) THEN -((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) ELSE ((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) END)::DOUBLE / 100 END) AS absence_pct FROM staff_schedule GROUP BY week),
first_rows AS (SELECT week, event, service, row_number() OVER (PARTITION BY week, lower(strip_accents(event))
                 ORDER BY service NULLS FIRST, event NULLS FIRST) AS rn FROM services_weekly)
SELECT f.week, f.event, f.service, w.presences, w.absence_pct
FROM first_rows f JOIN w ON f.week = w.week
WHERE f.rn = 1 AND w.presences = 0 ORDER BY f.week
