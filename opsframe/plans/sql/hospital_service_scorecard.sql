WITH p AS (SELECT lower(strip_accents(service)) AS k, min(service) AS s, count(*) AS stays,
             (CASE WHEN count((departure_date - arrival_date)) <> 0 THEN (CASE WHEN (sum((departure_date - arrival_date)) < 0) <> (count((departure_date - arrival_date)) < 0) THEN -((2 * abs(sum((departure_date - arrival_date))) * 10000 + abs(count((departure_date - arrival_date)))) // (2 * abs(count((departure_date - arrival_date))))) ELSE ((2 * abs(sum((departure_date - arrival_date))) * 10000 + abs(count((departure_date - arrival_date)))) // (2 * abs(count((departure_date - arrival_date))))) END)::DOUBLE / 10000 END) AS avg_stay_days,
             (CASE WHEN count(satisfaction) <> 0 THEN (CASE WHEN (sum(satisfaction) < 0) <> (count(satisfaction) < 0) THEN -((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) ELSE ((2 * abs(sum(satisfaction)) * 10000 + abs(count(satisfaction))) // (2 * abs(count(satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction
           FROM (SELECT patient_id, name, age, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS arrival_date, CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS departure_date,
       service, satisfaction FROM patients) p WHERE service IS NOT NULL GROUP BY lower(strip_accents(service))),
w AS (SELECT lower(strip_accents(service)) AS k, min(service) AS s, sum(patients_request)::BIGINT AS requested,
             sum(patients_refused)::BIGINT AS refused,
             (CASE WHEN sum(patients_request) <> 0 THEN (CASE WHEN (sum(patients_refused) < 0) <> (sum(patients_request) < 0) THEN -((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) ELSE ((2 * abs(sum(patients_refused)) * 10000 + abs(sum(patients_request))) // (2 * abs(sum(patients_request)))) END)::DOUBLE / 100 END) AS refused_pct,
             (CASE WHEN count(staff_morale) <> 0 THEN (CASE WHEN (sum(staff_morale) < 0) <> (count(staff_morale) < 0) THEN -((2 * abs(sum(staff_morale)) * 10000 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) ELSE ((2 * abs(sum(staff_morale)) * 10000 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) END)::DOUBLE / 10000 END) AS avg_morale
      FROM services_weekly WHERE service IS NOT NULL GROUP BY lower(strip_accents(service))),
a AS (SELECT lower(strip_accents(service)) AS k, min(service) AS s, count(*) AS shifts,
             (CASE WHEN count(*) <> 0 THEN (CASE WHEN (count(CASE WHEN present = 0 THEN 1 END) < 0) <> (count(*) < 0) THEN -((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) ELSE ((2 * abs(count(CASE WHEN present = 0 THEN 1 END)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) END)::DOUBLE / 100 END) AS absence_pct
      FROM staff_schedule WHERE service IS NOT NULL GROUP BY lower(strip_accents(service))),
keys AS (SELECT k FROM p UNION SELECT k FROM w UNION SELECT k FROM a)
SELECT least(p.s, w.s, a.s) AS service, p.stays, p.avg_stay_days, p.avg_satisfaction, w.requested, w.refused,
       w.refused_pct, w.avg_morale, a.shifts, a.absence_pct
FROM keys LEFT JOIN p ON keys.k = p.k LEFT JOIN w ON keys.k = w.k LEFT JOIN a ON keys.k = a.k
