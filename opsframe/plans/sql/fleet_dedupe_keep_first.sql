SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_otm, responsable,
       operacion, tiempo_reparacion, horas_hombre, denominacion_sistema
FROM (SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(equipo)), fecha, numero_otm, operacion
        ORDER BY fecha NULLS FIRST, equipo NULLS FIRST, numero_otm NULLS FIRST, operacion NULLS FIRST,
                 ubicacion_tecnica NULLS FIRST, glosa NULLS FIRST, clase_otm NULLS FIRST,
                 responsable NULLS FIRST, tiempo_reparacion NULLS FIRST, horas_hombre NULLS FIRST,
                 denominacion_sistema NULLS FIRST) AS rn
      FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones) prepared) numbered
WHERE rn = 1 OR (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL)
