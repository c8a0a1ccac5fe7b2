SELECT min(equipo) AS equipo, fecha, numero_otm, operacion, count(*) AS copies
FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones) prepared
GROUP BY lower(strip_accents(equipo)), fecha, numero_otm, operacion
HAVING count(*) > 1
