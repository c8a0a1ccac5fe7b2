SELECT min(service) AS service, max(available_beds) AS max_beds,
       (CASE WHEN count(available_beds) <> 0 THEN (CASE WHEN (sum(available_beds) < 0) <> (count(available_beds) < 0) THEN -((2 * abs(sum(available_beds)) * 1 + abs(count(available_beds))) // (2 * abs(count(available_beds)))) ELSE ((2 * abs(sum(available_beds)) * 1 + abs(count(available_beds))) // (2 * abs(count(available_beds)))) END) END)::BIGINT AS avg_beds, max(patients_request) AS max_demand,
       (CASE WHEN count(patients_request) <> 0 THEN (CASE WHEN (sum(patients_request) < 0) <> (count(patients_request) < 0) THEN -((2 * abs(sum(patients_request)) * 1 + abs(count(patients_request))) // (2 * abs(count(patients_request)))) ELSE ((2 * abs(sum(patients_request)) * 1 + abs(count(patients_request))) // (2 * abs(count(patients_request)))) END) END)::BIGINT AS avg_demand,
       (sum(patients_admitted) + sum(patients_refused))::BIGINT AS total_patients
FROM services_weekly GROUP BY lower(strip_accents(service))
