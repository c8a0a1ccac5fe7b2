SELECT count(patient_id) AS patients, min(service) AS service,
       (CASE WHEN count(satisfaction) <> 0 THEN (CASE WHEN (sum(satisfaction) < 0) <> (count(satisfaction) < 0) THEN -((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) ELSE ((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction,
       (CASE WHEN count(age) <> 0 THEN (CASE WHEN (sum(age) < 0) <> (count(age) < 0) THEN -((2 * abs(sum(age)) * 10000 + abs(count(age))) // (2 * abs(count(age)))) ELSE ((2 * abs(sum(age)) * 10000 + abs(count(age))) // (2 * abs(count(age)))) END)::DOUBLE / 10000 END) AS avg_age
FROM patients GROUP BY lower(strip_accents(service)) ORDER BY patients DESC
