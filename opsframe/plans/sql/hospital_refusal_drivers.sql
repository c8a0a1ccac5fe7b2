WITH b AS (SELECT lower(strip_accents(service)) AS k, week, count(*) FILTER (present = 0) / count(*) AS absence
           FROM staff_schedule GROUP BY lower(strip_accents(service)), week HAVING count(present) > 0),
o AS (SELECT s.*, lower(strip_accents(s.service)) AS k, CASE WHEN patients_request <> 0 THEN patients_refused / patients_request END AS r, absence
      FROM services_weekly s LEFT JOIN b ON b.k = lower(strip_accents(s.service)) AND b.week = s.week)
SELECT min(service) AS service, count(*) AS service_weeks, round(corr(r, patients_request), 4) AS refused_vs_demand,
       round(corr(r, available_beds), 4) AS refused_vs_beds, round(corr(r, absence), 4) AS refused_vs_absence,
       round(corr(r, staff_morale), 4) AS refused_vs_morale
FROM o GROUP BY k
