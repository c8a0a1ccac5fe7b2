-- uses: clean_log
SELECT year(fecha)::INTEGER AS year, sum(tiempo_reparacion)::BIGINT AS total_time FROM clean_log GROUP BY year(fecha)
