WITH a AS (SELECT lower(strip_accents(service)) AS k, min(service) AS s, sum(satisfaction) AS t, count(satisfaction) AS n
           FROM patients WHERE service IS NOT NULL GROUP BY lower(strip_accents(service))),
b AS (SELECT lower(strip_accents(service)) AS k, min(service) AS s, sum(staff_morale) AS t, count(staff_morale) AS n
      FROM services_weekly WHERE service IS NOT NULL GROUP BY lower(strip_accents(service)))
SELECT least(a.s, b.s) AS service, (CASE WHEN a.n <> 0 THEN (CASE WHEN (a.t < 0) <> (a.n < 0) THEN -((2 * abs(a.t) * 10000 + abs(a.n)) // (2 * abs(a.n))) ELSE ((2 * abs(a.t) * 10000 + abs(a.n)) // (2 * abs(a.n))) END)::DOUBLE / 10000 END) AS avg_satisfaction, (CASE WHEN b.n <> 0 THEN (CASE WHEN (b.t < 0) <> (b.n < 0) THEN -((2 * abs(b.t) * 10000 + abs(b.n)) // (2 * abs(b.n))) ELSE ((2 * abs(b.t) * 10000 + abs(b.n)) // (2 * abs(b.n))) END)::DOUBLE / 10000 END) AS avg_morale
FROM a JOIN b ON a.k = b.k ORDER BY avg_satisfaction DESC NULLS LAST
