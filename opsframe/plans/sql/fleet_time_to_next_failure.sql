-- uses: clean_log
WITH f AS (SELECT lower(strip_accents(equipo)) AS u, lower(strip_accents(denominacion_sistema)) AS k, fecha, min(denominacion_sistema) AS s
           FROM clean_log WHERE denominacion_sistema IS NOT NULL AND fecha IS NOT NULL AND equipo IS NOT NULL GROUP BY ALL),
names AS (SELECT k, min(s) AS denominacion_sistema FROM f GROUP BY k),
w AS (SELECT k, lead(fecha) OVER (PARTITION BY u, k ORDER BY fecha) AS next, coalesce(next, (SELECT max(fecha) FROM clean_log)) - fecha AS days FROM f),
d AS (SELECT a.k, a.days, count(*) FILTER (b.days >= a.days) AS at_risk, count(*) FILTER (b.days = a.days AND b.next IS NOT NULL) AS failed
      FROM (SELECT DISTINCT k, days FROM w WHERE next IS NOT NULL) a JOIN w b ON a.k = b.k GROUP BY a.k, a.days)
SELECT denominacion_sistema, days::INTEGER AS days, at_risk, failed, product(1 - failed / at_risk) OVER (PARTITION BY k ORDER BY days) AS running_share FROM d JOIN names USING (k)
