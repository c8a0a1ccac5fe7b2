WITH c AS (
  SELECT 'patients' AS source_table, service AS spelling, count(*) AS row_count FROM patients WHERE service IS NOT NULL GROUP BY service
  UNION ALL SELECT 'services_weekly', service, count(*) FROM services_weekly WHERE service IS NOT NULL GROUP BY service
  UNION ALL SELECT 'staff', service, count(*) FROM staff WHERE service IS NOT NULL GROUP BY service
  UNION ALL SELECT 'staff_schedule', service, count(*) FROM staff_schedule WHERE service IS NOT NULL GROUP BY service)
SELECT source_table, spelling, min(spelling) OVER (PARTITION BY lower(strip_accents(spelling))) AS canonical, row_count FROM c
