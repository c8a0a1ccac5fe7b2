SELECT count(event) AS service_weeks, min(event) AS event FROM services_weekly GROUP BY lower(strip_accents(event))
