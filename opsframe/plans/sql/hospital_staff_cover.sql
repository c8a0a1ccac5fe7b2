WITH p AS (SELECT service, lower(strip_accents(service)) AS k, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS a,
              CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS d FROM patients),
days AS (SELECT k, service, unnest(generate_series(a, d - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM p WHERE d > a),
census AS (SELECT k, day, count(*) AS n, min(service) AS service FROM days GROUP BY k, day),
w AS (SELECT k, year(day)::INTEGER AS year, ((dayofyear(day) + 6) // 7)::INTEGER AS week, sum(n)::BIGINT AS patient_days, max(n) AS peak_in_house FROM census GROUP BY ALL),
names AS (SELECT k, min(service) AS service FROM census GROUP BY k),
beds AS (SELECT lower(strip_accents(service)) AS k, week, max(available_beds) AS available_beds FROM services_weekly GROUP BY ALL),
j AS (SELECT names.service, w.year, w.week, patient_days, peak_in_house, available_beds,
             available_beds * CASE WHEN w.week < 53 THEN 7 ELSE dayofyear(make_date(w.year, 12, 31)) - 364 END AS capacity
      FROM w JOIN names ON w.k IS NOT DISTINCT FROM names.k LEFT JOIN beds ON beds.k = w.k AND beds.week = w.week),
o AS (SELECT *, CASE WHEN capacity <> 0 THEN ((2 * patient_days * 10000 + capacity) // (2 * capacity))::DOUBLE / 100 END AS occupancy_pct,
             CASE WHEN week < 53 THEN 7 ELSE dayofyear(make_date(year, 12, 31)) - 364 END AS days FROM j),
staff AS (SELECT lower(strip_accents(service)) AS k, week, count(DISTINCT staff_id) AS staff_scheduled,
                 CASE WHEN count(present) > 0 THEN count(DISTINCT staff_id) FILTER (present = 1) END AS staff_present FROM staff_schedule GROUP BY ALL)
SELECT o.service, year, o.week, patient_days, available_beds, occupancy_pct, coalesce(staff_scheduled, 0) AS staff_scheduled, staff_present,
       CASE WHEN staff_present > 0 THEN ((2 * patient_days * 100 + days * staff_present) // (2 * days * staff_present))::DOUBLE / 100 END AS patients_per_staff
FROM o LEFT JOIN staff ON staff.k = lower(strip_accents(o.service)) AND staff.week = o.week
