SELECT (CASE WHEN count(*) <> 0 THEN (CASE WHEN (sum(n) < 0) <> (count(*) < 0) THEN -((2 * abs(sum(n)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) ELSE ((2 * abs(sum(n)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) END)::DOUBLE / 10000 END) AS avg_patients
FROM (SELECT count(patient_id) AS n FROM patients GROUP BY lower(strip_accents(service))) g
