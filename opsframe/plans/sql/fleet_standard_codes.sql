-- uses: clean_log
SELECT * REPLACE (upper(trim(equipo)) AS equipo, upper(trim(responsable)) AS responsable, upper(trim(clase_otm)) AS clase_otm) FROM clean_log
