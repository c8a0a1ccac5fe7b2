SELECT (SELECT count(*) FROM mtt_camiones) AS rows_before,
       (SELECT count(*) FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_otm, responsable,
         operacion, tiempo_reparacion, horas_hombre, denominacion_sistema
  FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(equipo)), fecha, numero_otm, operacion) AS copies
        FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones) prepared) counted
  WHERE copies = 1 OR (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL)) p) AS rows_after,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_otm, responsable,
         operacion, tiempo_reparacion, horas_hombre, denominacion_sistema
  FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(equipo)), fecha, numero_otm, operacion) AS copies
        FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones) prepared) counted
  WHERE copies = 1 OR (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL)) p
                              GROUP BY lower(strip_accents(equipo)), fecha, numero_otm, operacion
                              HAVING count(*) > 1) g) AS duplicate_keys_left
