-- uses: clean_log
SELECT min(responsable) AS responsable, fecha, count(DISTINCT lower(strip_accents(equipo))) AS units,
       count(*) AS operations, sum(tiempo_reparacion)::BIGINT AS total_time
FROM clean_log WHERE responsable IS NOT NULL AND fecha IS NOT NULL
GROUP BY lower(strip_accents(responsable)), fecha HAVING count(DISTINCT lower(strip_accents(equipo))) > 1
