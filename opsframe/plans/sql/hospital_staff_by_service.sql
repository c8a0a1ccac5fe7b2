SELECT min(service) AS service, count(staff_id) AS staff FROM staff GROUP BY lower(strip_accents(service)) ORDER BY staff DESC
