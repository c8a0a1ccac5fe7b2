-- uses: clean_log
WITH g AS (
  SELECT year(fecha)::INTEGER AS year, month(fecha)::INTEGER AS month, min(denominacion_sistema) AS denominacion_sistema,
         sum(tiempo_reparacion) AS total_time
  FROM clean_log GROUP BY year(fecha), month(fecha), lower(strip_accents(denominacion_sistema)))
SELECT year, month, denominacion_sistema, total_time::BIGINT AS total_time,
       (CASE WHEN sum(total_time) OVER (PARTITION BY year, month) <> 0 THEN (CASE WHEN (total_time < 0) <> (sum(total_time) OVER (PARTITION BY year, month) < 0) THEN -((2 * abs(total_time) * 10000 + abs(sum(total_time) OVER (PARTITION BY year, month))) // (2 * abs(sum(total_time) OVER (PARTITION BY year, month)))) ELSE ((2 * abs(total_time) * 10000 + abs(sum(total_time) OVER (PARTITION BY year, month))) // (2 * abs(sum(total_time) OVER (PARTITION BY year, month)))) END)::DOUBLE / 100 END) AS month_pct
FROM g
