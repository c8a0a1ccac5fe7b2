SELECT min(service) AS service, count(CASE WHEN present = 1 THEN 1 END) AS presences, count(CASE WHEN present = 0 THEN 1 END) AS absences,
       count(*) AS shifts, (CASE WHEN count(*) <> 0 THEN (CASE WHEN (count(CASE WHEN present = 0 THEN 1 END) < 0) <> (count(*) < 0) THEN -((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) ELSE ((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) END)::DOUBLE / 100 END) AS absence_pct FROM staff_schedule GROUP BY lower(strip_accents(service))
