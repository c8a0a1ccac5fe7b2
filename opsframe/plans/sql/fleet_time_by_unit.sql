-- uses: clean_log
SELECT min(equipo) AS equipo, sum(tiempo_reparacion)::BIGINT AS total_time,
       (CASE WHEN count(tiempo_reparacion) <> 0 THEN (CASE WHEN (sum(tiempo_reparacion) < 0) <> (count(tiempo_reparacion) < 0) THEN -((2 * abs(sum(tiempo_reparacion)) * 1 + abs(count(tiempo_reparacion))) // (2 * abs(count(tiempo_reparacion)))) ELSE ((2 * abs(sum(tiempo_reparacion)) * 1 + abs(count(tiempo_reparacion))) // (2 * abs(count(tiempo_reparacion)))) END) END)::BIGINT AS avg_time
FROM clean_log GROUP BY lower(strip_accents(equipo)) ORDER BY total_time DESC NULLS LAST
