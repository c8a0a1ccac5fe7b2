-- uses: clean_log
SELECT fecha, glosa, responsable, tiempo_reparacion, personal_involucrado, occurrence
FROM (SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(glosa)), lower(strip_accents(responsable)) ORDER BY fecha NULLS FIRST, equipo NULLS FIRST, numero_otm NULLS FIRST, operacion NULLS FIRST, ubicacion_tecnica NULLS FIRST, glosa NULLS FIRST, clase_otm NULLS FIRST, responsable NULLS FIRST, tiempo_reparacion NULLS FIRST, horas_hombre NULLS FIRST, personal_involucrado NULLS FIRST, denominacion_sistema NULLS FIRST)::INTEGER AS occurrence
FROM clean_log WHERE lower(strip_accents(responsable)) = lower(strip_accents((SELECT responsable FROM (SELECT min(responsable) AS responsable, sum(tiempo_reparacion) AS t
                FROM clean_log GROUP BY lower(strip_accents(responsable))) w
   ORDER BY t DESC NULLS LAST, responsable ASC NULLS FIRST LIMIT 1)))) r
