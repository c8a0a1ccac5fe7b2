-- uses: clean_log
SELECT year(fecha)::INTEGER AS year, month(fecha)::INTEGER AS month, sum(tiempo_reparacion)::BIGINT AS total_time
FROM clean_log GROUP BY year(fecha), month(fecha) ORDER BY total_time DESC NULLS LAST
