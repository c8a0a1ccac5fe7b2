-- uses: clean_log
SELECT min(responsable) AS responsable, count(*) AS operations, sum(tiempo_reparacion)::BIGINT AS total_time,
       (CASE WHEN count(personal_involucrado) <> 0 THEN (CASE WHEN (sum(personal_involucrado) < 0) <> (count(personal_involucrado) < 0) THEN -((2 * abs(sum(personal_involucrado)) * 1 + abs(count(personal_involucrado))) // (2 * abs(count(personal_involucrado)))) ELSE ((2 * abs(sum(personal_involucrado)) * 1 + abs(count(personal_involucrado))) // (2 * abs(count(personal_involucrado)))) END) END)::BIGINT AS avg_crew,
       min(fecha) AS first_date, max(fecha) AS last_date, (max(fecha) - min(fecha))::INTEGER AS span_days,
       CASE WHEN max(fecha) - min(fecha) <= 30 THEN 'Temporary' WHEN max(fecha) - min(fecha) > 30 THEN 'Permanent Staff' END AS contract_type,
       count(DISTINCT lower(strip_accents(equipo))) AS units
FROM clean_log GROUP BY lower(strip_accents(responsable))
