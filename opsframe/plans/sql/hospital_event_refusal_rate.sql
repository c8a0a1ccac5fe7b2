SELECT min(event) AS event, count(*) AS service_weeks, sum(patients_request)::BIGINT AS requested,
       sum(patients_refused)::BIGINT AS refused, (CASE WHEN sum(patients_request) <> 0 THEN (CASE WHEN (sum(patients_refused) < 0) <> (sum(patients_request) < 0) THEN -((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) ELSE ((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) END)::DOUBLE / 100 END) AS refused_pct
FROM services_weekly GROUP BY lower(strip_accents(event)) ORDER BY refused_pct DESC NULLS LAST
