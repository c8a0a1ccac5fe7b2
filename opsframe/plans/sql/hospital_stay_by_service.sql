SELECT min(service) AS service, (CASE WHEN count((departure_date - arrival_date)) <> 0 THEN (CASE WHEN (sum((departure_date - arrival_date)) < 0) <> (count((departure_date - arrival_date)) < 0) THEN -((2 * abs(sum((departure_date - arrival_date))) * 10000 + abs(count((departure_date - arrival_date)))) // (2 * abs(count((departure_date - arrival_date))))) ELSE ((2 * abs(sum((departure_date - arrival_date))) * 10000 + abs(count((departure_date - arrival_date)))) // (2 * abs(count((departure_date - arrival_date))))) END)::DOUBLE / 10000 END) AS avg_stay_days,
       (CASE WHEN count(satisfaction) <> 0 THEN (CASE WHEN (sum(satisfaction) < 0) <> (count(satisfaction) < 0) THEN -((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) ELSE ((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction
FROM (SELECT patient_id, name, age, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS arrival_date, CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS departure_date,
       service, satisfaction FROM patients) p GROUP BY lower(strip_accents(service)) ORDER BY avg_stay_days DESC NULLS LAST
