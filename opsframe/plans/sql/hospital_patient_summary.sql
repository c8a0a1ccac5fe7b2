SELECT count(patient_id) AS patients, min(arrival_date) AS first_arrival, max(departure_date) AS last_departure,
       (CASE WHEN count(satisfaction) <> 0 THEN (CASE WHEN (sum(satisfaction) < 0) <> (count(satisfaction) < 0) THEN -((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) ELSE ((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction, min(satisfaction) AS min_satisfaction,
       max(satisfaction) AS max_satisfaction, (CASE WHEN count(age) <> 0 THEN (CASE WHEN (sum(age) < 0) <> (count(age) < 0) THEN -((2 * abs(sum(age)) * 10000 + abs(count(age))) // (2 * abs(count(age)))) ELSE ((2 * abs(sum(age)) * 10000 + abs(count(age))) // (2 * abs(count(age)))) END)::DOUBLE / 10000 END) AS avg_age
FROM (SELECT patient_id, name, age, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS arrival_date, CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS departure_date,
       service, satisfaction FROM patients) p
