-- uses: clean_log
SELECT min(denominacion_sistema) AS denominacion_sistema, sum(tiempo_reparacion)::BIGINT AS total_time,
       (CASE WHEN (SELECT sum(tiempo_reparacion) FROM clean_log) <> 0 THEN (CASE WHEN (sum(tiempo_reparacion) < 0) <> ((SELECT sum(tiempo_reparacion) FROM clean_log) < 0) THEN -((2 * abs(sum(tiempo_reparacion)) * 10000 + abs((SELECT sum(tiempo_reparacion) FROM clean_log))) // (2 * abs((SELECT sum(tiempo_reparacion) FROM clean_log)))) ELSE ((2 * abs(sum(tiempo_reparacion)) * 10000 + abs((SELECT sum(tiempo_reparacion) FROM clean_log))) // (2 * abs((SELECT sum(tiempo_reparacion) FROM clean_log)))) END)::DOUBLE / 100 END) AS time_pct
FROM clean_log GROUP BY lower(strip_accents(denominacion_sistema)) ORDER BY time_pct DESC NULLS LAST
