SELECT min(service) AS service, max(available_beds) AS max_beds, max(patients_request) AS max_demand,
       (CASE WHEN max(available_beds) <> 0 THEN (CASE WHEN (max(patients_request) < 0) <> (max(available_beds) < 0) THEN -((2 * abs(max(patients_request)) * 100 + abs(max(available_beds))) // (2 * abs(max(available_beds)))) ELSE ((2 * abs(max(patients_request)) * 100 + abs(max(available_beds))) // (2 * abs(max(available_beds)))) END)::DOUBLE / 100 END) AS peak_ratio
FROM services_weekly GROUP BY lower(strip_accents(service)) ORDER BY peak_ratio DESC NULLS LAST
