-- uses: clean_log
WITH f AS (SELECT lower(strip_accents(equipo)) AS u, lower(strip_accents(denominacion_sistema)) AS k, fecha, min(denominacion_sistema) AS s
           FROM clean_log WHERE denominacion_sistema IS NOT NULL AND fecha IS NOT NULL AND equipo IS NOT NULL GROUP BY ALL),
names AS (SELECT k, min(s) AS name, count(*) AS failures FROM f GROUP BY k),
pairs AS (SELECT a.k AS a, b.k AS b, count(DISTINCT (a.u, a.fecha)) AS followed
          FROM f a JOIN f b ON a.u = b.u AND a.k <> b.k AND b.fecha > a.fecha AND b.fecha <= a.fecha + 30 GROUP BY a.k, b.k),
p AS (SELECT x.name AS first_system, y.name AS next_system, x.failures, followed, sum(followed) OVER (PARTITION BY b) AS o,
             (SELECT sum(failures) FROM names) - y.failures AS of FROM pairs JOIN names x ON x.k = a JOIN names y ON y.k = b)
SELECT first_system, next_system, failures, followed, ((2 * followed * 10000 + failures) // (2 * failures))::DOUBLE / 100 AS followed_pct,
       ((2 * o * 10000 + of) // (2 * of))::DOUBLE / 100 AS usual_pct,
       ((2 * followed * of * 100 + failures * o) // (2 * failures * o))::DOUBLE / 100 AS lift FROM p
