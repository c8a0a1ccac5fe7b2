-- uses: clean_log
SELECT count(DISTINCT lower(strip_accents(equipo))) AS units FROM clean_log
