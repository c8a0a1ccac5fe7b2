-- uses: clean_log
SELECT min(responsable) AS responsable, min(fecha) AS first_date, max(fecha) AS last_date,
       (max(fecha) - min(fecha))::INTEGER AS span_days
FROM clean_log GROUP BY lower(strip_accents(responsable)) ORDER BY span_days DESC NULLS LAST
