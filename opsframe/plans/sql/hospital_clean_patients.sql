SELECT patient_id, name, age, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS arrival_date, CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS departure_date,
       service, satisfaction FROM patients
