-- uses: clean_log
WITH c AS (SELECT *, lower(strip_accents(denominacion_sistema)) AS k, lower(strip_accents(equipo)) AS u, lower(strip_accents(responsable)) AS w FROM clean_log),
span AS (SELECT w, CASE WHEN max(fecha) - min(fecha) <= 30 THEN 'Temporary' ELSE 'Permanent Staff' END AS contract_type FROM c WHERE fecha IS NOT NULL GROUP BY w),
d AS (SELECT DISTINCT u, k, fecha FROM c),
m AS (SELECT c.*, EXISTS (SELECT 1 FROM d WHERE d.u = c.u AND d.k = c.k AND d.fecha > c.fecha AND d.fecha <= c.fecha + 30) AS back
      FROM c WHERE responsable IS NOT NULL AND fecha IS NOT NULL AND denominacion_sistema IS NOT NULL),
g AS (SELECT k, contract_type, min(denominacion_sistema) AS s, count(DISTINCT m.w) AS technicians, count(*) AS operations, count(*) FILTER (back) AS returned
      FROM m JOIN span ON m.w = span.w GROUP BY k, contract_type)
SELECT min(s) OVER (PARTITION BY k) AS denominacion_sistema, contract_type, technicians, operations, returned,
       ((2 * returned * 10000 + operations) // (2 * operations))::DOUBLE / 100 AS returned_pct FROM g
