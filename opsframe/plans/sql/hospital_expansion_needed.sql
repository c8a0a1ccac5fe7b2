SELECT * FROM (
  SELECT service, max_beds, avg_demand, (CASE WHEN max_beds <> 0 THEN (CASE WHEN (avg_demand < 0) <> (max_beds < 0) THEN -((2 * abs(avg_demand) * 100 + abs(max_beds)) // (2 * abs(max_beds))) ELSE ((2 * abs(avg_demand) * 100 + abs(max_beds)) // (2 * abs(max_beds))) END)::DOUBLE / 100 END) AS expansion_factor
  FROM (SELECT min(service) AS service, max(available_beds) AS max_beds,
               (CASE WHEN count(patients_request) <> 0 THEN (CASE WHEN (sum(patients_request) < 0) <> (count(patients_request) < 0) THEN -((2 * abs(sum(patients_request)) * 1 + abs(count(patients_request))) // (2 * abs(count(patients_request)))) ELSE ((2 * abs(sum(patients_request)) * 1 + abs(count(patients_request))) // (2 * abs(count(patients_request)))) END) END)::BIGINT AS avg_demand
        FROM services_weekly GROUP BY lower(strip_accents(service))) g) f
WHERE expansion_factor >= 1
