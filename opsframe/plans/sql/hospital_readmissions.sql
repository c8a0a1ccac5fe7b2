WITH p AS (SELECT patient_id, service, lower(strip_accents(service)) AS k, CASE WHEN regexp_full_match(arrival_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(arrival_date, '%Y-%m-%d')::DATE END AS a,
              CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(departure_date, '%Y-%m-%d')::DATE END AS d FROM patients),
s AS (SELECT patient_id, k, a, d, min(service) AS service FROM p WHERE d >= a GROUP BY patient_id, k, a, d),
r AS (SELECT *, EXISTS (SELECT 1 FROM s AS t WHERE t.patient_id = s.patient_id AND t.a > s.d AND t.a <= s.d + 30) AS back FROM s)
SELECT min(service) AS service, count(*) AS stays, count(*) FILTER (back) AS readmitted,
       ((2 * count(*) FILTER (back) * 10000 + count(*)) // (2 * count(*)))::DOUBLE / 100 AS readmitted_pct FROM r GROUP BY k
