SELECT min(event) AS event, sum(patients_request)::BIGINT AS requested FROM services_weekly GROUP BY lower(strip_accents(event))
