-- uses: clean_log
SELECT *, CASE WHEN span_days <= 30 THEN 'Temporary' WHEN span_days > 30 THEN 'Permanent Staff' END AS contract_type
FROM (SELECT min(responsable) AS responsable, min(fecha) AS first_date, max(fecha) AS last_date,
       (max(fecha) - min(fecha))::INTEGER AS span_days
FROM clean_log GROUP BY lower(strip_accents(responsable))) s ORDER BY span_days DESC NULLS LAST
