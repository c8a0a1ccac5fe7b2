SELECT month, sum(patients_request)::BIGINT AS requested, sum(patients_refused)::BIGINT AS refused,
       (CASE WHEN count(patient_satisfaction) <> 0 THEN (CASE WHEN (sum(patient_satisfaction) < 0) <> (count(patient_satisfaction) < 0) THEN -((2 * abs(sum(patient_satisfaction)) * 10000 + abs(count(patient_satisfaction))) // (2 * abs(count(patient_satisfaction)))) ELSE ((2 * abs(sum(patient_satisfaction)) * 10000 + abs(count(patient_satisfaction))) // (2 * abs(count(patient_satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction,
       (CASE WHEN sum(patients_request) <> 0 THEN (CASE WHEN (sum(patients_refused) < 0) <> (sum(patients_request) < 0) THEN -((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) ELSE ((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) END)::DOUBLE / 100 END) AS refused_pct
FROM services_weekly WHERE lower(strip_accents(service)) = 'emergency' GROUP BY month ORDER BY refused_pct DESC NULLS LAST
