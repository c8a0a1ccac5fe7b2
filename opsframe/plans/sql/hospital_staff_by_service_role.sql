SELECT min(service) AS service, min(role) AS role, count(*) AS staff FROM staff GROUP BY lower(strip_accents(service)), lower(strip_accents(role))
