SELECT (SELECT count(*) FROM patients) AS patient_rows,
  (SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients) d) AS patient_copies,
  (SELECT count(*) FROM (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) > 1) r) AS repeated_ids,
  (SELECT count(*) FROM patients WHERE arrival_date IS NOT NULL AND (CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END) IS NULL) AS bad_arrivals,
  (SELECT count(*) FROM patients WHERE departure_date IS NOT NULL AND (CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END) IS NULL) AS bad_departures,
  (SELECT count(*) FROM patients WHERE departure_date IS NULL) AS null_departures,
  (SELECT count(*) FROM patients WHERE (CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END) < (CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END)) AS reversed_stays,
  (SELECT count(*) FROM patients WHERE service IS NULL) AS null_services,
  (SELECT count(*) FROM services_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM services_weekly) d) AS week_copies,
  (SELECT count(*) FROM staff_schedule WHERE present IS NULL) AS null_present
