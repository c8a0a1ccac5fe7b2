SELECT patient_id, count(*) AS row_count,
       count(DISTINCT (arrival_date, departure_date, service)) AS distinct_stays
FROM patients GROUP BY patient_id HAVING count(*) > 1
