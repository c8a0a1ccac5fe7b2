-- uses: clean_log
WITH c AS (SELECT lower(strip_accents(denominacion_sistema)) AS k, denominacion_sistema AS s, date_trunc('month', fecha)::DATE AS m, coalesce(tiempo_reparacion, 0) AS t,
                  coalesce(horas_hombre, 0) AS h FROM clean_log WHERE fecha IS NOT NULL),
months AS (SELECT m, row_number() OVER (ORDER BY m) AS i FROM (SELECT DISTINCT m FROM c)),
scopes AS (SELECT 'fleet' AS scope, NULL AS k, NULL AS s UNION ALL SELECT 'system', k, min(s) FROM c GROUP BY k),
series AS (SELECT scope, scopes.k, scopes.s, months.m, i, coalesce(sum(t), 0)::BIGINT AS t, coalesce(sum(h), 0)::BIGINT AS h FROM scopes CROSS JOIN months
           LEFT JOIN c ON c.m = months.m AND (scope = 'fleet' OR c.k IS NOT DISTINCT FROM scopes.k) GROUP BY ALL),
sides AS (SELECT a.scope, a.k, a.s, a.m AS season_start, b.m AS season_end, a.i AS i, b.i - a.i + 1 AS n, count(*) AS months,
                 sum(x.t) FILTER (x.i BETWEEN a.i AND b.i) AS t, sum(x.t) FILTER (x.i NOT BETWEEN a.i AND b.i) AS ot,
                 sum(x.h) FILTER (x.i BETWEEN a.i AND b.i) AS h, sum(x.h) FILTER (x.i NOT BETWEEN a.i AND b.i) AS oh
          FROM series a JOIN series b ON a.scope = b.scope AND a.k IS NOT DISTINCT FROM b.k AND b.i >= a.i
          JOIN series x ON a.scope = x.scope AND a.k IS NOT DISTINCT FROM x.k GROUP BY ALL),
best AS (SELECT *, months - n AS r FROM sides WHERE r > 0 AND t * r > ot * n
         QUALIFY row_number() OVER (PARTITION BY scope, k ORDER BY round(((t * r - ot * n)::DOUBLE ** 2) / (n * r), 6) DESC, i, n) = 1)
SELECT scopes.scope, scopes.s AS denominacion_sistema, season_start, season_end, ((2 * t * 100 + n) // (2 * n))::DOUBLE / 100 AS season_time,
       ((2 * ot * 100 + r) // (2 * r))::DOUBLE / 100 AS other_time, ((2 * h * 100 + n) // (2 * n))::DOUBLE / 100 AS season_labour,
       ((2 * oh * 100 + r) // (2 * r))::DOUBLE / 100 AS other_labour FROM scopes LEFT JOIN best ON best.scope = scopes.scope AND best.k IS NOT DISTINCT FROM scopes.k
