-- uses: clean_log
SELECT min(fecha) AS first_date, max(fecha) AS last_date, (max(fecha) - min(fecha))::INTEGER AS span_days FROM clean_log
