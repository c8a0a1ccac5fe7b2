-- uses: clean_log
WITH d AS (SELECT lower(strip_accents(equipo)) AS u, fecha, min(equipo) AS equipo, count(*) AS n, sum(tiempo_reparacion)::BIGINT AS t FROM clean_log WHERE fecha IS NOT NULL GROUP BY ALL),
o AS (SELECT *, coalesce(fecha - lag(fecha) OVER (PARTITION BY u ORDER BY fecha) > 1, true) AS opens, min(equipo) OVER (PARTITION BY u) AS shown FROM d),
v AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY u ORDER BY fecha) AS visit FROM o)
SELECT shown AS equipo, min(fecha) AS visit_start, max(fecha) AS visit_end, (max(fecha) - min(fecha) + 1)::INTEGER AS visit_days, sum(n)::BIGINT AS operations,
       sum(t)::BIGINT AS total_time FROM v GROUP BY u, shown, visit
