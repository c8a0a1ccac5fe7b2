WITH prepared AS (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones),
counted AS (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(equipo)), fecha, numero_otm, operacion) AS copies FROM prepared)
SELECT (SELECT count(*) FROM mtt_camiones) AS row_count,
       (SELECT count(*) FROM mtt_camiones) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mtt_camiones) d) AS exact_copies,
       (SELECT count(*) FROM mtt_camiones WHERE fecha IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END) IS NULL) AS bad_dates,
       (SELECT count(*) FROM mtt_camiones WHERE fecha IS NULL) AS null_dates,
       (SELECT count(*) FROM prepared WHERE (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL)) AS null_key_rows,
       (SELECT count(*) FROM counted WHERE NOT (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL) AND copies > 1) AS repeated_key_rows,
       (SELECT count(*) FROM mtt_camiones WHERE tiempo_de_reparacion = 0) AS zero_time,
       (SELECT count(*) FROM mtt_camiones WHERE denominacion_del_sistema IS NULL) AS null_system
