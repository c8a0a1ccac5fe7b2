-- uses: clean_log
SELECT min(denominacion_sistema) AS denominacion_sistema, count(denominacion_sistema) AS operations,
       (CASE WHEN (SELECT count(*) FROM clean_log) <> 0 THEN (CASE WHEN (count(denominacion_sistema) < 0) <> ((SELECT count(*) FROM clean_log) < 0) THEN -((2 * abs(count(denominacion_sistema)) * 10000 + abs((SELECT count(*) FROM clean_log))) // (2 * abs((SELECT count(*) FROM clean_log)))) ELSE ((2 * abs(count(denominacion_sistema)) * 10000 + abs((SELECT count(*) FROM clean_log))) // (2 * abs((SELECT count(*) FROM clean_log)))) END)::DOUBLE / 100 END) AS operations_pct
FROM clean_log GROUP BY lower(strip_accents(denominacion_sistema)) ORDER BY operations DESC
