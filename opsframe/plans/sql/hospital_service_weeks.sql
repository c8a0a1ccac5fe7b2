SELECT * FROM services_weekly WHERE lower(strip_accents(service)) = 'emergency'
