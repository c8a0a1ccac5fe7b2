-- uses: clean_log
WITH u AS (SELECT lower(strip_accents(denominacion_sistema)) AS k, min(denominacion_sistema) AS s, min(equipo) AS unit, sum(tiempo_reparacion)::BIGINT AS t
           FROM clean_log GROUP BY lower(strip_accents(denominacion_sistema)), lower(strip_accents(equipo))),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY t DESC NULLS LAST, unit) AS n, sum(t) OVER (PARTITION BY k)::BIGINT AS all_time,
             count(*) OVER (PARTITION BY k) AS units, min(s) OVER (PARTITION BY k) AS shown FROM u)
SELECT shown AS denominacion_sistema, units, all_time AS total_time, CASE WHEN t IS NOT NULL THEN unit END AS top_unit, t AS top_time,
       CASE WHEN all_time <> 0 THEN ((2 * t * 10000 + all_time) // (2 * all_time))::DOUBLE / 100 END AS top_unit_pct
FROM r WHERE n = 1
