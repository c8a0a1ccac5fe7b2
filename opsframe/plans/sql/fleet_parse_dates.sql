SELECT equipo, numero_otm, operacion, fecha AS fecha_text, CASE WHEN regexp_full_match(regexp_replace(fecha, '\s+', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(fecha, '\s+', '', 'g'), '%d/%m/%Y')::DATE END AS fecha FROM mtt_camiones
