-- uses: clean_log
SELECT min(clase_otm) AS clase_otm, count(*) AS operations FROM clean_log GROUP BY lower(strip_accents(clase_otm))
