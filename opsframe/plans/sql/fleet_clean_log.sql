SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_otm, responsable, operacion,
       tiempo_reparacion, horas_hombre, (CASE WHEN tiempo_reparacion <> 0 THEN (CASE WHEN (horas_hombre < 0) <> (tiempo_reparacion < 0) THEN -((2 * abs(horas_hombre) * 1 + abs(tiempo_reparacion)) // (2 * abs(tiempo_reparacion))) ELSE ((2 * abs(horas_hombre) * 1 + abs(tiempo_reparacion)) // (2 * abs(tiempo_reparacion))) END) END)::BIGINT::INTEGER AS personal_involucrado,
       CASE WHEN lower(strip_accents(denominacion_sistema)) LIKE '%cami%' THEN 'CAMION' WHEN lower(strip_accents(denominacion_sistema)) LIKE '%plata%' THEN 'PLATAFORMA' WHEN lower(strip_accents(denominacion_sistema)) LIKE '%barra%' THEN 'BARRA LINK INFERIOR' WHEN lower(strip_accents(denominacion_sistema)) LIKE '%cabina%' THEN 'SISTEMA CABINA' WHEN lower(strip_accents(denominacion_sistema)) LIKE '%chasi%' THEN 'CHASIS' ELSE denominacion_sistema END AS denominacion_sistema
FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_otm, responsable,
         operacion, tiempo_reparacion, horas_hombre, denominacion_sistema
  FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(equipo)), fecha, numero_otm, operacion) AS copies
        FROM (SELECT equipo, ubicacion_tecnica, numero_otm, glosa, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha,
         clase_de_otm AS clase_otm, responsable, operacion,
         tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
         denominacion_del_sistema AS denominacion_sistema
  FROM mtt_camiones) prepared) counted
  WHERE copies = 1 OR (equipo IS NULL OR fecha IS NULL OR numero_otm IS NULL OR operacion IS NULL)) purged
