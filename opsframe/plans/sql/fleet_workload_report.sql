-- uses: clean_log
WITH m AS (
  SELECT 'unit' AS breakdown, equipo AS member, tiempo_reparacion AS t FROM clean_log
  UNION ALL SELECT 'month', strftime(fecha, '%Y-%m'), tiempo_reparacion FROM clean_log
  UNION ALL SELECT 'technician', responsable, tiempo_reparacion FROM clean_log
  UNION ALL SELECT 'task', glosa, tiempo_reparacion FROM clean_log
  UNION ALL SELECT 'order_class', clase_otm, tiempo_reparacion FROM clean_log
  UNION ALL SELECT 'system', denominacion_sistema, tiempo_reparacion FROM clean_log),
a AS (SELECT sum(tiempo_reparacion)::BIGINT AS d FROM clean_log),
g AS (SELECT breakdown, min(member) AS member, count(*) AS operations, sum(t)::BIGINT AS total_time FROM m GROUP BY breakdown, lower(strip_accents(member)))
SELECT g.*, CASE WHEN d <> 0 THEN ((2 * total_time * 10000 + d) // (2 * d))::DOUBLE / 100 END AS time_pct FROM g, a
