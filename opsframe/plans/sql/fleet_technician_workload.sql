-- uses: clean_log
SELECT min(responsable) AS responsable, sum(tiempo_reparacion)::BIGINT AS total_time,
       (CASE WHEN count(personal_involucrado) <> 0 THEN (CASE WHEN (sum(personal_involucrado) < 0) <> (count(personal_involucrado) < 0) THEN -((2 * abs(sum(personal_involucrado)) * 1 + abs(count(personal_involucrado))) // (2 * abs(count(personal_involucrado)))) ELSE ((2 * abs(sum(personal_involucrado)) * 1 + abs(count(personal_involucrado))) // (2 * abs(count(personal_involucrado)))) END) END)::BIGINT AS avg_crew
FROM clean_log GROUP BY lower(strip_accents(responsable)) ORDER BY total_time DESC NULLS LAST
